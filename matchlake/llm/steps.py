"""Shared operator helpers for row keys and for materializing intermediate tables."""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, octet_length, struct, xxhash64

from matchlake.scratch import materialize, short_lived
from matchlake.session import LIBRARY_DEFAULTS, apply_defaults, using_settings

_SESSION_DEFAULTS = {
    # The default batch of 10,000 documents can take hundreds of megabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
}

_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish documents even with null or duplicate ids."""
    return xxhash64(col("doc_id").cast("long"), col("text").cast("string"))


def apply_session_defaults(rows: DataFrame) -> DataFrame:
    """Apply the session defaults that these operators require, and return ``rows`` unchanged."""
    apply_defaults(rows.sparkSession, LIBRARY_DEFAULTS | _SESSION_DEFAULTS)
    return rows


def select_corpus_columns(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``row_key``, ``text`` and ``extra_columns`` to avoid name clashes."""
    doc_id = col("doc_id").cast("long")
    text = col("text").cast("string")
    return apply_session_defaults(docs).select(
        doc_id, row_key().alias("row_key"), text, *extra_columns
    )


def total_bytes(rows: DataFrame, column: str = "text") -> int:
    """Return the total bytes in a string or binary column, used to choose the shard count."""
    return rows.agg(F.sum(octet_length(column))).first()[0] or 0


def join_on_document_keys(
    rows: DataFrame, other: DataFrame, how: str = "left"
) -> DataFrame:
    """Join two DataFrames on ``doc_id`` (null-safe) and ``row_key``."""
    other = other.withColumnsRenamed({"doc_id": "found_id", "row_key": "found_key"})
    join_condition = expr("row_key = found_key AND doc_id <=> found_id")
    return rows.join(other, join_condition, how).drop("found_id", "found_key")


def whole(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and the full input row, of any schema, as a ``doc`` struct."""
    return select_corpus_columns(docs, struct("*").alias("doc")).drop("text")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``doc_id`` and ``row_key``."""
    return join_on_document_keys(
        whole(docs), excluded.select("doc_id", "row_key"), "left_anti"
    ).select("doc.*")


def replace_document_text(rows: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``doc`` struct from ``whole``, updating ``text`` and, if present, ``n_chars``."""
    doc = col("doc").withField("text", text)
    doc_schema = rows.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        doc = doc.withField("n_chars", length(text).cast("long"))
    return rows.select(doc.alias("doc")).select("doc.*")


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory and clean up the upstream shuffle files."""
    with using_settings(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows)


def stores_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and then drop its intermediate tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with short_lived():
            return caller_context.run(stored, build(*args, **kwargs))

    return wrapper

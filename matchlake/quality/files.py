"""Load status audit and schema profiling for raw files."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    count,
    count_distinct,
    expr,
    octet_length,
    to_json,
)

from matchlake.functions.json_scanner import values
from matchlake.functions.numbers import null_to_zero, totals
from matchlake.scratch import materialize
from matchlake.sources.raw_folder import classify_files

# Nesting levels flattened with native Spark expressions. The provider's format has three.
_TYPICAL_NESTING_DEPTH = 4

_JSON_TYPE_SQL = """CASE
    WHEN members IS NOT NULL THEN 'object'
    WHEN try_cast(value AS array<variant>) IS NOT NULL THEN 'array'
    ELSE decode(
        schema_of_variant(value), 'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'number'
    )
END"""


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's load status in a raw scan, loadable entry count and size in bytes."""
    return classify_files(
        files.withColumn("n_bytes", octet_length("body").cast("bigint"))
    ).select(
        "object_key",
        "league_code",
        "verdict",
        null_to_zero(array_size("entries")).cast("bigint").alias("entries"),
        "n_bytes",
    )


def profile_schema(files: DataFrame) -> DataFrame:
    """Profile every field path and JSON type in the loaded entries.

    Reports occurrence counts, file counts and first and last landing times. A field that appears,
    disappears or changes type indicates schema drift.

    Objects are flattened to any depth; arrays are not traversed. The top levels are flattened in
    one pass. Rare deeper objects and entries rejected by Spark's parser are kept as JSON strings in
    ``unopened`` and parsed afterwards, so the number of passes does not grow with nesting depth.
    """
    file_keys = ["object_key", "landed_at"]
    fields = classify_files(files).selectExpr(
        *file_keys,
        "inline(arrays_zip(entries, if(reread, payloads, array()))) AS (value, unopened)",
    )
    fields = fields.selectExpr(
        *file_keys,
        "unopened",
        "CAST(NULL AS string) AS field_path",
        "'object' AS json_type",
        "if(unopened IS NULL, try_cast(value AS map<string, variant>), NULL) AS members",
    )
    for _ in range(_TYPICAL_NESTING_DEPTH):
        fields = _expand_next_level(fields)
    per_file = materialize(
        fields.withColumn("unopened", coalesce("unopened", to_json("members")))
        .groupBy(*file_keys, "field_path", "json_type", "unopened")
        .agg(count("*").alias("occurrences"))
    )
    field_counts = per_file.drop("unopened")
    unparsed = per_file.filter("unopened IS NOT NULL")
    remaining_counts = unparsed.mapInArrow(
        _flatten_remaining_fields, field_counts.schema.toNullable()
    )
    return (
        field_counts.filter("field_path IS NOT NULL")
        .union(remaining_counts)
        .groupBy("field_path", "json_type")
        .agg(
            *totals("occurrences"),
            count_distinct("object_key").alias("n_files"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )


def _expand_next_level(fields: DataFrame) -> DataFrame:
    """Explode ``members`` into child rows, keeping each parent row with ``members`` set to null."""
    explode_expr = "explode_outer(array_append(map_entries(members), NULL)) AS member"
    path_expr = "nvl2(key, concat_ws('.', field_path, key), field_path)"
    return (
        fields.selectExpr("*", explode_expr)
        .select(*fields.columns, "member.*")
        .withColumn("members", expr("try_cast(value AS map<string, variant>)"))
        .withColumn("json_type", expr(f"nvl2(key, {_JSON_TYPE_SQL}, json_type)"))
        .withColumn("field_path", expr(path_expr))
        .select(*fields.columns)
    )


def _flatten_remaining_fields(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            parent_path = [] if row["field_path"] is None else [row["field_path"]]
            field_rows = [
                row
                | {
                    "field_path": _encode_field_path(parent_path + path),
                    "json_type": json_type,
                }
                for path, json_type, _, _ in values(row["unopened"])
                if path and None not in path
            ]
            yield pa.RecordBatch.from_pylist(
                field_rows, batch.drop_columns("unopened").schema
            )


def _encode_field_path(path: list[str]) -> bytes:
    """Encode a field path as dot-separated UTF-8.

    Unpaired surrogates are valid in JSON keys but not in UTF-8, so they become "?", as in Spark.
    """
    return ".".join(path).encode(errors="replace")

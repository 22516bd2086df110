"""Ad hoc Spark SQL against the match table, exposed as the ``matches`` view."""

import uuid
from collections import Counter
from collections.abc import Mapping
from pathlib import Path
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchlake import filesystem
from matchlake.session import using_settings

VIEW_NAME = "matches"

# Prevents another thread from replacing the temp view before a statement has resolved it.
_VIEW_LOCK = Lock()


class StatementError(RuntimeError):
    """A SQL statement failed during planning or execution. The message includes Spark's error."""


def run_sql(
    matches: DataFrame,
    statement: str | Path,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL string, or the SQL file at a ``Path``, and return the typed result.

    ``parameters`` are bound to the statement's ``:name`` markers.
    """
    sql_text = (
        statement.read_text(encoding="utf-8")
        if isinstance(statement, Path)
        else statement
    )
    try:
        with _VIEW_LOCK:
            matches.createOrReplaceTempView(VIEW_NAME)
            return matches.sparkSession.sql(sql_text, args=dict(parameters or {}))
    except PySparkException as error:
        raise StatementError(f"The statement was refused: {error}") from error


def execute_report(
    matches: DataFrame,
    statement: str | Path,
    result_dir: str,
    parameters: Mapping[str, object] | None = None,
) -> str:
    """Run a SQL statement, write its result under a new execution ID and return that ID.

    Duplicate column names are suffixed with their position. The original names are preserved in
    the column metadata.
    """
    result = run_sql(matches, statement, parameters)
    names = result.columns
    name_counts = Counter(name.lower() for name in result.columns)
    aliased_cols = [
        col(str(index)).alias(
            name if name_counts[name.lower()] == 1 else f"{name} ({index})",
            metadata={"name": name},
        )
        for index, name in enumerate(names)
    ]
    result = _rename_columns_by_position(result).select(*aliased_cols)
    execution_id = str(uuid.uuid4())
    try:
        result.write.parquet(filesystem.join(result_dir, execution_id))
    except (PySparkException, Py4JJavaError) as error:
        raise StatementError(f"Execution {execution_id} failed: {error}") from error
    return execution_id


def fetch_result(spark: SparkSession, result_dir: str, execution_id: str) -> DataFrame:
    """Read a stored result as strings, preserving nulls and formatting timestamps in UTC."""
    result = spark.read.parquet(filesystem.join(result_dir, execution_id))
    names = [field.metadata.get("name", field.name) for field in result.schema]
    string_cols = [
        col(str(index)).cast("string").alias(name) for index, name in enumerate(names)
    ]
    # A cast captures the session time zone at planning time.
    with using_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        return _rename_columns_by_position(result).select(*string_cols)


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*map(str, range(len(df.columns))))

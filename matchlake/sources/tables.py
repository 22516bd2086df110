"""Plain Parquet tables: the inputs in a data folder, and stored reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from matchlake import filesystem
from matchlake.schemas import MATCHES_SCHEMA, TABLE_SCHEMAS
from matchlake.session import apply_defaults
from matchlake.sources.literals import create_empty_df
from matchlake.sources.partitioned import PartitionedTable


def read_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read ``name``.parquet, a file or a folder, from ``data_dir`` with its declared schema.

    With ``missing_ok``, return an empty DataFrame if the table does not exist.
    """
    apply_defaults(spark)
    path = filesystem.join(data_dir, f"{name}.parquet")
    if missing_ok and not filesystem.exists(spark, path):
        return create_empty_df(spark, TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def serving_table(spark: SparkSession, data_dir: str) -> PartitionedTable:
    """Return the table that jobs export matches to, partitioned by league."""
    path = filesystem.join(data_dir, "curated_matches.parquet")
    return PartitionedTable(spark, path, MATCHES_SCHEMA, ("league_code",))


def read_matches(
    spark: SparkSession, data_dir: str, missing_ok: bool = False
) -> DataFrame:
    """Read matches for reports and models from ``serving_table``, or else a plain Parquet table."""
    table = serving_table(spark, data_dir)
    if table.exists():
        return table.read()
    return read_table(spark, data_dir, "curated_matches", missing_ok)


def store_report(
    report: DataFrame, result_folder: str, name: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Write a report under ``name``, overwriting any previous version, and read it back."""
    path = filesystem.join(result_folder, name)
    if sort_by:
        report = report.orderBy(*map(asc_nulls_last, sort_by))
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)

"""Queries that flatten the raw JSON in a data folder's tables into rows."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.sources.raw_folder import restore_files, scan_folder
from matchlake.sources.responses import explode_responses
from matchlake.sources.tables import read_table


def response_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match entry in the provider's successful responses."""
    return explode_responses(read_table(spark, data_dir, "api_responses"))


def raw_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived snapshot files to a folder and return one row per entry."""
    folder = restore_files(read_table(spark, data_dir, "raw_files"))
    return scan_folder(spark, folder).entries.select(
        "object_key",
        "entry_no",
        "league_code",
        "run_date",
        "match_id",
        "status",
        "payload",
    )

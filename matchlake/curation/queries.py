"""Curation queries over the raw matches in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.curation import versions
from matchlake.curation.normalize import normalize
from matchlake.curation.validate import quarantine_invalid
from matchlake.operators.reshape import flatten
from matchlake.scratch import new_scratch_path
from matchlake.sources.tables import read_table


def flatten_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw matches to one column per leaf field, including those the match table drops."""
    return flatten(read_table(spark, data_dir, "raw_matches"))


def normalize_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw row to the match schema, keeping its snapshot id and entry number."""
    return normalize(
        read_table(spark, data_dir, "raw_matches"), ["snapshot_id", "entry_no"]
    )


def match_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reject reason for each raw row, or null if the row is valid."""
    matches = normalize_matches(spark, data_dir)
    valid_df, rejected_df = quarantine_invalid(
        matches, new_scratch_path(spark, "validation")
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(
        "snapshot_id", "entry_no", "league_code", "match_id", "reject_reason"
    )


def dedup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record and the raw record count for each match."""
    return versions.get_latest_records(read_table(spark, data_dir, "raw_matches"))


def competition_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competition with its latest name and code."""
    return versions.build_competition_catalog(
        read_table(spark, data_dir, "raw_matches")
    )


def match_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of status, kick-off and score changes for each match."""
    return versions.build_change_history(read_table(spark, data_dir, "raw_matches"))


def score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose final score was corrected after it was first reported."""
    return versions.score_corrections(read_table(spark, data_dir, "raw_matches"))

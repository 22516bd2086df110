"""Data quality audits of the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.quality import calls, files, serving, snapshots
from matchlake.sources.tables import read_matches, read_table


def fetch_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch outcomes, retries and fallbacks per league."""
    return calls.summarize_fetch_outcomes(read_table(spark, data_dir, "api_responses"))


def season_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses that contain matches outside the requested season."""
    return calls.find_season_mismatches(read_table(spark, data_dir, "api_responses"))


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a raw scan loads each stored file, with the reason if it is skipped."""
    return files.audit_files(read_table(spark, data_dir, "raw_files"))


def raw_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types observed in the raw JSON, including when they appeared."""
    return files.profile_schema(read_table(spark, data_dir, "raw_files"))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested matches per league, pivoted by season."""
    return snapshots.ingest_summary(
        read_table(spark, data_dir, "raw_matches"),
        read_table(spark, data_dir, "league_names"),
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the competitions and date ranges to refetch because results are overdue."""
    return snapshots.find_overdue_results(read_table(spark, data_dir, "raw_matches"))


def approx_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of matches, teams, referees and venues in the snapshots."""
    return snapshots.estimate_distinct_counts(
        read_table(spark, data_dir, "raw_matches")
    )


def approx_result_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the latency from kick-off until the result lands."""
    return snapshots.estimate_result_latency(read_table(spark, data_dir, "raw_matches"))


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, finished matches and matches with a score, per league and overall."""
    return serving.dataset_counts(read_matches(spark, data_dir))


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and duplicate matches by league and season."""
    return serving.field_coverage(read_matches(spark, data_dir))


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team name variants and the likely canonical spelling of each."""
    return serving.find_name_variants(read_matches(spark, data_dir))


def conflicting_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches with more than one final score in the serving table."""
    return serving.conflicting_results(read_matches(spark, data_dir))

"""Batch job entry points that run on the tables in a data directory.

Each job returns its output, read back from storage. Output is written to ``output``, which
defaults to a new directory under the shared scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchlake import filesystem
from matchlake.plans import (
    daily,
    dashboard,
    export,
    ingest,
    merge,
    refresh,
    statements,
    training,
)
from matchlake.scratch import new_scratch_path
from matchlake.sources.partitioned import PartitionedTable
from matchlake.sources.raw_folder import restore_files
from matchlake.sources.raw_zone import RawZone
from matchlake.sources.tables import read_matches, read_table

# Default SQL statements. Dates are derived from epoch seconds, so they are in UTC regardless of
# the session time zone.
STATUS_OVERVIEW_SQL = """
SELECT league_code, season, status,
       count(*) AS n_matches,
       sum(total_goals) AS goals,
       date_from_unix_date(int(floor(unix_seconds(min(match_date)) / 86400))) AS first_day,
       date_from_unix_date(int(floor(unix_seconds(max(match_date)) / 86400))) AS last_day
FROM matches
GROUP BY league_code, season, status
"""

SCORELINE_COUNTS_SQL = """
SELECT league_code, home_goals, away_goals,
       count(*) AS n_matches,
       max(match_date) AS last_seen
FROM matches
WHERE status = 'FINISHED' AND home_goals IS NOT NULL AND away_goals IS NOT NULL
GROUP BY league_code, home_goals, away_goals
"""


def raw_snapshot_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land each day's API responses in the raw zone and list the stored snapshots."""
    raw_zone = RawZone(
        spark, filesystem.join(output or new_scratch_path(spark, "lake"), "raw")
    )
    raw_zone.land(read_table(spark, data_dir, "api_responses"))
    return raw_zone.inventory()


def season_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seasons: list[int] | None = None,
    leagues: list[str] | None = None,
) -> DataFrame:
    """Land the API responses and publish the cleaned match table."""
    responses = read_table(spark, data_dir, "api_responses")
    lake = output or new_scratch_path(spark, "lake")
    return ingest.ingest_seasons(responses, lake, seasons, leagues).table


def full_refresh_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the full pipeline from API responses to stored reports and return the standings."""
    responses = read_table(spark, data_dir, "api_responses")
    return refresh.full_refresh(
        responses, output or new_scratch_path(spark, "lake"), run_id
    )["standings"]


def curated_table_build(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the typed match table from the archived snapshot files, with one row per entry."""
    raw_dir = restore_files(read_table(spark, data_dir, "raw_files"))
    lake = output or new_scratch_path(spark, "lake")
    return export.build_curated_table(spark, raw_dir, lake, strict).table


def serving_cache_export(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Export the dashboard's cleaned match table from the archived snapshot files."""
    raw_dir = restore_files(read_table(spark, data_dir, "raw_files"))
    serving_dir = output or new_scratch_path(spark, "serving")
    return export.export_serving_table(spark, raw_dir, serving_dir, strict).table


def daily_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run: date | None = None,
    last_run: date | None = None,
) -> DataFrame:
    """Run daily ingestion over a date range, by default for every run date in the snapshots."""
    raw = read_table(spark, data_dir, "raw_matches")
    return daily.ingest_days(
        raw, output or new_scratch_path(spark, "lake"), first_run, last_run
    )


def _get_or_create_curated_table(
    spark: SparkSession, data_dir: str, lake: str | None
) -> PartitionedTable:
    """Return the lake's curated table, initializing it from the serving table if missing."""
    path = filesystem.join(lake or new_scratch_path(spark, "lake"), "curated")
    return merge.get_or_create_match_table(read_matches(spark, data_dir), path)


def curated_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the raw snapshots into a stored copy of the serving table."""
    table = _get_or_create_curated_table(spark, data_dir, output)
    return merge.upsert_matches(table, read_table(spark, data_dir, "raw_matches")).table


def season_reload(
    spark: SparkSession, data_dir: str, output: str | None = None, season: int = 2024
) -> DataFrame:
    """Rebuild one season of a stored copy of the serving table from the raw snapshots."""
    table = _get_or_create_curated_table(spark, data_dir, output)
    return merge.reload_season(
        table, read_table(spark, data_dir, "raw_matches"), season
    )


def model_training_job(
    spark: SparkSession, data_dir: str, output: str | None = None, league: str = "PL"
) -> DataFrame:
    """Train and save one league's model from the raw snapshots, and report its accuracy."""
    raw = read_table(spark, data_dir, "raw_matches")
    return training.train_league(
        raw, league, output or new_scratch_path(spark, "models")
    ).report


def raw_folder_training_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    league: str = "PL",
    strict: bool = False,
) -> DataFrame:
    """Train and save a league's model from archived snapshots; report its gain over the baseline."""
    archive = read_table(spark, data_dir, "raw_files")
    raw_dir = restore_files(
        archive.filter(archive["object_key"].startswith(f"raw/{league}/"))
    )
    model_dir = output or new_scratch_path(spark, "models")
    return training.train_league_from_files(
        spark, raw_dir, league, model_dir, strict
    ).report


def league_dashboard_job(
    spark: SparkSession, data_dir: str, output: str | None = None, league: str = "PL"
) -> DataFrame:
    """Write one league's dashboard pages and return its standings page."""
    crests, league_names = (
        read_table(spark, data_dir, name) for name in ("team_crests", "league_names")
    )
    matches = read_matches(spark, data_dir)
    dashboard_dir = output or new_scratch_path(spark, "dashboard")
    return dashboard.build_pages(matches, crests, league_names, league, dashboard_dir)[
        "standings"
    ]


def sql_report_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    statement: str = STATUS_OVERVIEW_SQL,
) -> DataFrame:
    """Run a SQL statement against ``matches``, write the result and read it back as strings."""
    result_dir = output or new_scratch_path(spark, "results")
    execution_id = statements.execute_report(
        read_matches(spark, data_dir), statement, result_dir
    )
    return statements.fetch_result(spark, result_dir, execution_id)


def adhoc_sql_query(
    spark: SparkSession, data_dir: str, statement: str = SCORELINE_COUNTS_SQL
) -> DataFrame:
    """Query ``matches`` and return the typed result. The default statement counts scorelines."""
    return statements.run_sql(read_matches(spark, data_dir), statement)

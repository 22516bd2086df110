"""Ingestion of provider responses into the published match table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from matchlake import filesystem
from matchlake.curation.normalize import normalize_entries
from matchlake.curation.versions import get_latest_valid_records
from matchlake.functions.matches import is_finished
from matchlake.plans.results import JobResult, collect_and_log_summary
from matchlake.schemas import STRING, build_schema
from matchlake.sources.literals import create_small_df
from matchlake.sources.partitioned import match_table
from matchlake.sources.raw_zone import ENTRY_VERSION_COLUMNS, RawZone


def read_latest_matches(raw_zone: RawZone) -> DataFrame:
    """Return the latest valid version of every match in the raw zone."""
    return get_latest_valid_records(
        normalize_entries(raw_zone.entries(), ENTRY_VERSION_COLUMNS),
        ENTRY_VERSION_COLUMNS,
    )


def ingest_seasons(
    responses: DataFrame,
    lake_path: str,
    seasons: Sequence[int] | None = None,
    leagues: Sequence[str] | None = None,
) -> JobResult:
    """Land responses in ``lake_path``/raw and publish their leagues to ``lake_path``/curated.

    ``seasons`` and ``leagues`` filter the responses by request parameters and default to all.
    The selected leagues are rebuilt from the entire raw zone, and other leagues are unchanged. The
    summary counts total and finished rows per league, with zeros for leagues without data.
    """
    spark = responses.sparkSession
    if leagues is None:
        leagues = [
            code for (code,) in responses.select("league_code").distinct().collect()
        ]
    if seasons is not None:
        responses = responses.filter(col("requested_season").isin(list(seasons)))
    league_filter = col("league_code").isin(list(leagues))

    raw_zone = RawZone(spark, filesystem.join(lake_path, "raw"))
    raw_zone.land(responses.filter(league_filter))
    curated = match_table(spark, filesystem.join(lake_path, "curated"))
    curated.replace_where(
        read_latest_matches(raw_zone).filter(league_filter), league_filter
    )

    published_df = curated.read()
    leagues_df = create_small_df(
        spark,
        ({"league_code": code} for code in leagues),
        build_schema(league_code=STRING),
    )
    counts = (
        published_df.filter(league_filter)
        .unionByName(leagues_df, allowMissingColumns=True)
        .groupBy("league_code")
        .agg(
            count("match_id").alias("n_rows"),
            count_if(is_finished()).alias("n_finished"),
        )
    )
    return JobResult(published_df, collect_and_log_summary("Ingested", counts))

"""Daily ingestion of the previous day's matches, partitioned by match date."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, date_sub, make_date

from matchlake import filesystem
from matchlake.curation.normalize import normalize
from matchlake.curation.validate import filter_valid_matches
from matchlake.curation.versions import VERSION_COLUMNS
from matchlake.functions.dates import date_partition_columns, utc_day
from matchlake.functions.parsing import iso_instant
from matchlake.operators.top import latest_per_group
from matchlake.schemas import DATE, MATCHES_SCHEMA, STRING, build_schema
from matchlake.scratch import materialize
from matchlake.session import run_concurrently
from matchlake.sources.partitioned import PartitionedTable

_DATE_PARTITION_SCHEMA = build_schema(year=STRING, month=STRING, day=STRING)
_DAILY_MATCHES_SCHEMA = build_schema(
    build_schema(run_date=DATE), MATCHES_SCHEMA, _DATE_PARTITION_SCHEMA
)


def ingest_days(
    raw_df: DataFrame,
    lake_path: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Ingest the run dates from ``start_date`` through ``end_date`` and return the curated zone.

    If only ``start_date`` is given, just that date is run. Without ``start_date``, the run dates
    come from ``raw_df``. All runs are processed in one pass.

    Each run selects the rows with its ``run_date`` that kick off on the previous UTC day. It writes
    them unchanged to ``lake_path``/daily_raw, and validated and deduplicated to
    ``lake_path``/daily_curated, under ``year=YYYY/month=MM/day=DD``. It overwrites only its own
    partition, and a day without matches gets no partition.
    """
    spark = raw_df.sparkSession
    if start_date:
        n_runs = ((end_date or start_date) - start_date).days + 1
        run_dates = [start_date + timedelta(days=offset) for offset in range(n_runs)]
    else:
        available_dates = raw_df.select("run_date").dropna().distinct().collect()
        run_dates = [day for (day,) in available_dates if day <= (end_date or date.max)]
    match_day = date_sub("run_date", 1)
    batch_df = materialize(
        raw_df.filter(col("run_date").isin(run_dates))
        .filter(utc_day(iso_instant(col("utc_date"))) == match_day)
        .withColumns(date_partition_columns(match_day))
    )
    valid_df = filter_valid_matches(
        normalize(batch_df, [*VERSION_COLUMNS, *_DATE_PARTITION_SCHEMA.names])
    )
    deduplicated_df = latest_per_group(
        valid_df, ["run_date", "match_id"], VERSION_COLUMNS
    )

    raw_zone, curated_zone = (
        PartitionedTable(
            spark,
            filesystem.join(lake_path, name),
            schema,
            _DATE_PARTITION_SCHEMA.names,
        )
        for name, schema in (
            ("daily_raw", batch_df.schema),
            ("daily_curated", _DAILY_MATCHES_SCHEMA),
        )
    )
    partition_filter = date_add(make_date(*_DATE_PARTITION_SCHEMA.names), 1).isin(
        run_dates
    )
    writes = [(raw_zone, batch_df), (curated_zone, deduplicated_df)]
    run_concurrently(
        spark, lambda write: write[0].replace_where(write[1], partition_filter), writes
    )
    return curated_zone.read()

"""Sessionize provider API calls and flag whether each session ended successfully."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lag,
    lit,
    make_dt_interval,
    struct,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from matchlake import filesystem
from matchlake.functions.dates import MICROS_PER_SECOND, utc_day
from matchlake.functions.numbers import totals
from matchlake.operators.ordered import OrderedGroups
from matchlake.schemas import DATE, INT, LONG, STRING, TIMESTAMP, build_schema
from matchlake.scratch import materialize
from matchlake.sources.partitioned import ChangeSet, PartitionedTable
from matchlake.sources.responses import is_success
from matchlake.streaming.jobs import StreamJob

_SESSION_KEYS = ["league_code", "competition_id"]
_SESSIONS_SCHEMA = build_schema(
    league_code=STRING,
    competition_id=LONG,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    calls=LONG,
    failures=LONG,
    last_status=INT,
    last_response=LONG,
    month=DATE,
)


def fetch_sessions(calls: DataFrame, folder: str, gap_seconds: int = 60) -> StreamJob:
    """Sessionize API calls per competition into ``folder``/sessions, partitioned by end month.

    A call more than ``gap_seconds`` after the previous one starts a new session. Each batch is
    merged with stored sessions near its time range, so a late call can extend one or merge two.
    """
    spark = calls.sparkSession
    table = PartitionedTable(
        spark, filesystem.join(folder, "sessions"), _SESSIONS_SCHEMA, ["month"]
    )
    single_call_sessions_df = calls.select(
        *_SESSION_KEYS,
        col("fetched_at").alias("started_at"),
        col("fetched_at").alias("ended_at"),
        lit(1).alias("calls"),
        (~is_success()).cast("int").alias("failures"),
        col("http_status").alias("last_status"),
        col("response_id").alias("last_response"),
    )

    def merge_batch(batch_df: DataFrame, existing_df: DataFrame) -> ChangeSet:
        # Safe to pre-aggregate: calls in one tumbling window of gap_seconds always share a session.
        window_id = floor(unix_seconds("started_at") / gap_seconds)
        incoming_df = materialize(
            _aggregate_session_parts(batch_df.withColumn("part", window_id)),
            spark=spark,
        )
        gap = make_dt_interval(secs=lit(gap_seconds))
        time_ranges_df = incoming_df.groupBy(*_SESSION_KEYS).agg(
            (F.min("started_at") - gap).alias("since"),
            (F.max("ended_at") + gap).alias("until"),
        )
        first_month = time_ranges_df.agg(_utc_month(F.min("since"))).first()[0]
        overlapping_df = (
            existing_df.filter(col("month") >= first_month)
            .join(time_ranges_df, _SESSION_KEYS)
            .filter("ended_at >= since AND started_at <= until")
            .drop("since", "until")
        )
        merged_df = materialize(
            _merge_sessions(incoming_df.unionByName(overlapping_df), gap_seconds)
        )
        return ChangeSet(
            [*_SESSION_KEYS, "started_at"], added=merged_df, removed=overlapping_df
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.update(lambda existing_df: merge_batch(batch_df, existing_df), batch_name)

    def read_sessions() -> DataFrame:
        sessions_df = table.read().drop("last_response", "month")
        return sessions_df.withColumn("succeeded", is_success("last_status"))

    return StreamJob(single_call_sessions_df, folder, process_batch, read_sessions)


def _utc_month(timestamp: Column) -> Column:
    return trunc(utc_day(timestamp), "month")


def _merge_sessions(partial_sessions_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``gap_seconds`` apart."""
    idle_micros = unix_micros("started_at") - unix_micros("busy_before")
    sessionized = (
        OrderedGroups.of(
            partial_sessions_df, _SESSION_KEYS, ["started_at", "last_response"]
        )
        .running(F.max, busy_until=col("ended_at"))
        .looking_back(1, lambda window: {"busy_before": lag("busy_until").over(window)})
        .running(
            F.sum,
            part=when(idle_micros > gap_seconds * MICROS_PER_SECOND, 1).otherwise(0),
        )
    )
    return _aggregate_session_parts(sessionized.rows())


def _aggregate_session_parts(partial_sessions_df: DataFrame) -> DataFrame:
    """Aggregate partial sessions into one row per session key and ``part``."""
    return (
        partial_sessions_df.groupBy(*_SESSION_KEYS, "part")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max(struct("ended_at", "last_response", "last_status")).alias("last"),
            *totals("calls", "failures"),
        )
        .select("*", "last.*", _utc_month(col("last.ended_at")).alias("month"))
        .select(*_SESSIONS_SCHEMA.names)
    )

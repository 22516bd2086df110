"""Incrementally update weekly goals and team form from a stream of matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
    year,
)
from pyspark.sql.types import ArrayType

from matchlake import filesystem
from matchlake.features.form import MEASURES, FORM_WINDOW_SIZE
from matchlake.functions.dates import utc_midnight, week_monday
from matchlake.functions.matches import result_is, time_order
from matchlake.operators.reshape import appearances
from matchlake.operators.selection import finished
from matchlake.operators.top import top_n_per_group
from matchlake.schemas import (
    DOUBLE,
    INT,
    LONG,
    MATCHES_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from matchlake.scratch import materialize
from matchlake.sources.partitioned import ChangeSet, PartitionedTable, hash_bucket
from matchlake.streaming.jobs import N_BUCKETS, StreamJob

_WEEKLY_STATS_SCHEMA = build_schema(
    league_code=STRING,
    week_start=TIMESTAMP,
    n_matches=LONG,
    goals=LONG,
    home_wins=LONG,
    avg_goals=DOUBLE,
    year=INT,
)

# State stored per match: its sort columns (up to and including result) and its form measure inputs.
_APPEARANCE_SCHEMA = build_schema(
    MATCHES_SCHEMA[: MATCHES_SCHEMA.names.index("result") + 1],
    **dict.fromkeys(MEASURES.values(), LONG),
)
_FORM_SCHEMA = build_schema(
    build_schema(team=STRING, side=STRING, n_matches=LONG, last_match_date=TIMESTAMP),
    build_schema(**dict.fromkeys(MEASURES, DOUBLE)),
    recent=ArrayType(_APPEARANCE_SCHEMA),
    bucket=INT,
)


def weekly_goals(matches: DataFrame, folder: str) -> StreamJob:
    """Aggregate goals and home wins per league and UTC week into ``folder``/weeks.

    The streaming state holds one row per league and week. Each batch upserts the weeks it changed.
    """
    spark = matches.sparkSession
    table = PartitionedTable(
        spark, filesystem.join(folder, "weeks"), _WEEKLY_STATS_SCHEMA, ["year"]
    )
    weekly_stats_df = (
        finished(matches, ["match_date", "total_goals"])
        .groupBy("league_code", week_monday("match_date").alias("monday"))
        .agg(
            count("*").alias("n_matches"),
            F.sum("total_goals").alias("goals"),
            count_if(result_is("H")).alias("home_wins"),
        )
        .withColumn("avg_goals", col("goals") / col("n_matches"))
        .withColumns({"week_start": utc_midnight("monday"), "year": year("monday")})
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        updated_df = materialize(batch_df, spark=spark)
        table.update(
            lambda _: ChangeSet(["league_code", "week_start"], updated_df, updated_df),
            batch_name,
        )

    return StreamJob(
        weekly_stats_df,
        folder,
        process_batch,
        lambda: table.read().drop("year"),
        state_partitions=4,
    )


def team_form(
    matches: DataFrame,
    folder: str,
    window: int = FORM_WINDOW_SIZE,
    n_buckets: int = N_BUCKETS,
) -> StreamJob:
    """Maintain each team's home and away form, including its latest match, in ``folder``/form.

    Each row also stores the matches in its rolling window. Each batch is merged with them and
    trimmed to the latest ``window`` matches, so a late match counts only if it falls in the window.
    Teams are hashed into ``n_buckets`` buckets; this count must not change for an existing table.
    """
    spark = matches.sparkSession
    table = PartitionedTable(
        spark, filesystem.join(folder, "form"), _FORM_SCHEMA, ["bucket"]
    )
    keys = ["team", "side"]
    bucket = hash_bucket(n_buckets, "team")
    appearances_df = appearances(finished(matches, ["match_date"])).select(
        *keys, *_APPEARANCE_SCHEMA.names
    )
    newest_first = time_order(appearances_df, newest_first=True)

    def merge_batch(batch_df: DataFrame, existing_df: DataFrame) -> ChangeSet:
        incoming_df = materialize(batch_df.withColumn("bucket", bucket), spark=spark)
        affected_df = existing_df.filter(table.in_partitions_of(incoming_df)).join(
            incoming_df.select(*keys).distinct(), keys, "left_semi"
        )
        candidates_df = affected_df.select(*keys, inline("recent")).unionByName(
            incoming_df.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
        updated_df = materialize(
            top_n_per_group(candidates_df, keys, newest_first, window)
            .groupBy(*keys)
            .agg(
                count("*").alias("n_matches"),
                F.max("match_date").alias("last_match_date"),
                *[avg(column).alias(measure) for measure, column in MEASURES.items()],
                collect_list(struct(*_APPEARANCE_SCHEMA.names)).alias("recent"),
                bool_or("is_new").alias("is_new"),
            )
            .filter("is_new")
            .withColumn("bucket", bucket)
        )
        return ChangeSet(keys, updated_df, updated_df)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.update(lambda existing_df: merge_batch(batch_df, existing_df), batch_name)

    valid_df = appearances_df.filter("team IS NOT NULL")
    return StreamJob(
        valid_df, folder, process_batch, lambda: table.read().drop("recent", "bucket")
    )

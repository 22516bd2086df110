"""Incrementally update the match table and standings from a stream of snapshots."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from matchlake import filesystem
from matchlake.curation.normalize import normalize
from matchlake.curation.validate import filter_valid_matches
from matchlake.curation.versions import VERSION_COLUMNS
from matchlake.functions.matches import COMPETITION_SEASON, is_finished
from matchlake.operators.selection import filter_not_null
from matchlake.operators.top import latest_per_group
from matchlake.reports.standings import (
    TALLY_COLUMNS,
    standings_from_tallies,
    aggregate_tallies,
)
from matchlake.schemas import (
    DATE,
    INT,
    LONG,
    MATCH_COLUMNS,
    MATCHES_SCHEMA,
    STRING,
    build_schema,
)
from matchlake.scratch import materialize
from matchlake.sources.partitioned import (
    ChangeSet,
    PartitionedTable,
    PartitionRewrite,
    hash_bucket,
    match_table,
    id_range_filter,
)
from matchlake.streaming.jobs import N_BUCKETS, StreamJob

# Store version columns with each match to detect stale, late-arriving records.
_VERSIONED_MATCHES_SCHEMA = build_schema(
    MATCHES_SCHEMA, run_date=DATE, snapshot_id=LONG, entry_no=INT
)

# Columns needed to add a finished match to the standings or retract it.
_TALLY_INPUT_COLUMNS = (
    *COMPETITION_SEASON,
    *("home_team", "away_team", "home_goals", "away_goals", "result", "status"),
)
_MATCH_STATE_SCHEMA = build_schema(
    **{
        name: _VERSIONED_MATCHES_SCHEMA[name].dataType
        for name in ("match_id", *VERSION_COLUMNS, *_TALLY_INPUT_COLUMNS)
    }
)

_COUNTER_COLUMNS = (*TALLY_COLUMNS, "appearances")
_TEAM_TALLIES_SCHEMA = build_schema(
    league_code=STRING,
    competition=STRING,
    season=LONG,
    team=STRING,
    **dict.fromkeys(_COUNTER_COLUMNS, LONG),
)


def incremental_ingest(snapshots: DataFrame, folder: str) -> StreamJob:
    """Upsert a stream of raw matches into ``folder``/matches, partitioned by league and season.

    The table always holds the latest valid version of each match seen so far. Files are sorted by
    ID, so the lookup of existing versions can skip files outside the batch's ID range.
    """
    spark = snapshots.sparkSession
    table = match_table(
        spark, filesystem.join(folder, "matches"), _VERSIONED_MATCHES_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.update(
            lambda existing_df: _merge_batch(table, existing_df, batch_df), batch_name
        )

    valid_df = filter_valid_matches(normalize(snapshots, VERSION_COLUMNS))
    return StreamJob(
        valid_df, folder, process_batch, lambda: table.read().select(*MATCH_COLUMNS)
    )


def live_standings(
    snapshots: DataFrame, folder: str, n_buckets: int = N_BUCKETS
) -> StreamJob:
    """Incrementally update each competition's standings in ``folder``/standings from raw matches.

    A newer match version adds its tallies and retracts those of the superseded version, so seasons
    are never recomputed. A state table (``folder``/ledger) tracks each match's current version.
    Both tables use ``n_buckets`` hash buckets: state by match, standings by competition and season.
    """
    spark = snapshots.sparkSession
    state_table, standings_table = (
        PartitionedTable(
            spark,
            filesystem.join(folder, name),
            build_schema(schema, bucket=INT),
            ["bucket"],
        )
        for name, schema in (
            ("ledger", _MATCH_STATE_SCHEMA),
            ("standings", _TEAM_TALLIES_SCHEMA),
        )
    )

    def with_match_bucket(df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", hash_bucket(n_buckets, "match_id"))

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        @cache
        def get_versions() -> DataFrame:
            tally_inputs = [
                when(is_finished(), col(column)).alias(column)
                for column in _TALLY_INPUT_COLUMNS
            ]
            incoming_df = materialize(
                batch_df.select("match_id", *VERSION_COLUMNS, *tally_inputs),
                spark=spark,
            )
            state_df = state_table.read().filter(
                state_table.in_partitions_of(with_match_bucket(incoming_df))
            )
            return materialize(
                _join_versions(incoming_df, state_df, _TALLY_INPUT_COLUMNS)
            )

        def build_standings_changes(existing_df: DataFrame) -> ChangeSet:
            bucket = hash_bucket(n_buckets, *COMPETITION_SEASON)
            deltas_df = materialize(
                _compute_tally_deltas(get_versions()).withColumn("bucket", bucket)
            )
            affected_df = existing_df.filter(
                standings_table.in_partitions_of(deltas_df)
            )
            return _apply_tally_deltas(affected_df, deltas_df)

        def build_state_rewrite(_: DataFrame) -> PartitionRewrite:
            current_df = get_versions().selectExpr(
                "match_id", "coalesce(new, old) AS current"
            )
            state_df = with_match_bucket(current_df.select("match_id", "current.*"))
            added_df = with_match_bucket(_select_new_versions(get_versions()))
            return PartitionRewrite(
                lambda _: state_df, added_df, removed=added_df.limit(0)
            )

        # Commit the standings first: their deltas depend on the match state before this batch.
        standings_table.update(build_standings_changes, batch_name)
        state_table.update(build_state_rewrite, batch_name)

    valid_df = filter_valid_matches(normalize(snapshots, VERSION_COLUMNS))
    return StreamJob(
        valid_df,
        folder,
        process_batch,
        lambda: standings_from_tallies(standings_table.read(), COMPETITION_SEASON),
    )


def _merge_batch(
    table: PartitionedTable, existing_df: DataFrame, batch_df: DataFrame
) -> PartitionRewrite:
    """Build a rewrite of the partitions a batch changes, keeping each match's latest version.

    Affected partitions are identified from IDs and versions, so full rows are shuffled only once.
    """
    lookup_columns = ["match_id", *VERSION_COLUMNS, *table.partition_by]
    incoming_df = materialize(batch_df, spark=table.spark)
    candidates_df = existing_df.filter(id_range_filter(incoming_df, "match_id")).select(
        *lookup_columns
    )
    versions_df = materialize(
        _join_versions(incoming_df, candidates_df, table.partition_by).filter(
            "new IS NOT NULL"
        )
    )

    def merge_rows(partition_filter: Column) -> DataFrame:
        # Include versions from unchanged partitions so that stale, late records are still rejected.
        known_df = existing_df.filter(partition_filter).unionByName(
            candidates_df.filter(~partition_filter), allowMissingColumns=True
        )
        combined_df = incoming_df.unionByName(
            known_df.withColumn("known", lit(True)), allowMissingColumns=True
        )
        return latest_per_group(
            combined_df, ["match_id"], [*VERSION_COLUMNS, "known", *table.partition_by]
        )

    return PartitionRewrite(
        merge_rows,
        _select_new_versions(versions_df),
        _select_superseded_versions(versions_df),
    )


def _join_versions(
    incoming_df: DataFrame, existing_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Pair each match's stored version (``old``) with its latest incoming version (``new``).

    Both are structs of ``VERSION_COLUMNS`` and ``columns``. ``new`` is null if the stored version
    is at least as recent. Incoming rows are partially aggregated before the single shuffle.
    """
    state = struct(*VERSION_COLUMNS, *columns)
    combined_df = existing_df.select("match_id", state.alias("old")).unionByName(
        incoming_df.select("match_id", state.alias("new")), allowMissingColumns=True
    )
    latest_df = combined_df.groupBy("match_id").agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    old_version, new_version = (
        struct(*[f"{prefix}.{name}" for name in VERSION_COLUMNS])
        for prefix in ("old", "new")
    )
    return latest_df.withColumn(
        "new", when(isnull("old") | (new_version > old_version), col("new"))
    )


def _select_new_versions(versions_df: DataFrame) -> DataFrame:
    return versions_df.filter("new IS NOT NULL").select("match_id", "new.*")


def _select_superseded_versions(versions_df: DataFrame) -> DataFrame:
    return versions_df.filter("new IS NOT NULL AND old IS NOT NULL").select(
        "match_id", "old.*"
    )


def _compute_tally_deltas(versions_df: DataFrame) -> DataFrame:
    """Return per-team tally deltas, with ``sign`` 1 for additions and -1 for retractions.

    Matches whose tally inputs are unchanged produce no deltas.
    """
    changed_df = versions_df.filter(
        " OR ".join(f"NOT new.{name} <=> old.{name}" for name in _TALLY_INPUT_COLUMNS)
    )
    added_df = _select_new_versions(changed_df).withColumn("sign", lit(1))
    signed_df = added_df.union(
        _select_superseded_versions(changed_df).withColumn("sign", lit(-1))
    )
    return filter_not_null(
        aggregate_tallies(signed_df, [*COMPETITION_SEASON, "sign"]),
        [*COMPETITION_SEASON, "team"],
    )


def _apply_tally_deltas(existing_df: DataFrame, deltas_df: DataFrame) -> ChangeSet:
    team_keys = ["bucket", *COMPETITION_SEASON, "team"]
    previous_df = existing_df.join(deltas_df, team_keys, "left_semi").withColumn(
        "sign", lit(1)
    )
    updated_df = materialize(
        deltas_df.unionByName(previous_df)
        .groupBy(*team_keys)
        .agg(*[expr(f"sum(sign * {name}) AS {name}") for name in _COUNTER_COLUMNS])
    )
    return ChangeSet(
        team_keys, added=updated_df.filter("appearances > 0"), removed=updated_df
    )

"""Jobs that merge new snapshots into an existing match table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, row_number, struct

from matchlake import filesystem
from matchlake.curation.normalize import normalize
from matchlake.curation.validate import filter_valid_matches
from matchlake.curation.versions import get_current_matches
from matchlake.plans.results import JobResult, collect_and_log_summary
from matchlake.schemas import MATCH_COLUMNS
from matchlake.scratch import materialize
from matchlake.sources.partitioned import (
    PartitionedTable,
    PartitionRewrite,
    match_table,
)


def get_or_create_match_table(matches: DataFrame, path: str) -> PartitionedTable:
    """Return the match table at ``path``, initializing it from ``matches`` if it does not exist.

    An interrupted initial copy is rerun.
    """
    spark = matches.sparkSession
    table = match_table(spark, path)
    file_names = filesystem.list_directory(spark, path)
    if not table.exists() or (
        "_copy_begun" in file_names and "_copy_done" not in file_names
    ):
        filesystem.touch(spark, filesystem.join(path, "_copy_begun"))
        table.replace_partitions(matches)
        filesystem.touch(spark, filesystem.join(path, "_copy_done"))
    return table


def upsert_matches(table: PartitionedTable, raw_df: DataFrame) -> JobResult:
    """Upsert the current version of each raw match, replacing all existing rows with its ID.

    A match that changed league or season is removed from its old partition, and only partitions
    with changes are rewritten. The result is the merged table with each row's ``merge_action``:
    'inserted', 'updated', 'unchanged', or 'kept' if its ID is not among the incoming matches.
    """
    table.recover()
    target_df = table.read()
    partition_cols = table.partition_by

    # Locate the rows to replace by ID alone, so only the affected partitions are read in full.
    source_keys = materialize(
        filter_valid_matches(normalize(raw_df))
        .select("match_id", *partition_cols)
        .distinct()
    )
    replaced_df = target_df.join(source_keys, "match_id", "left_semi")
    partition_filter = table.in_partitions_of(
        replaced_df.select(*partition_cols).union(source_keys.select(*partition_cols))
    )
    affected_df = target_df.filter(partition_filter)
    joined_df = materialize(
        _join_with_merge_action(
            affected_df.filter("match_id IS NOT NULL"), get_current_matches(raw_df)
        )
    )

    output_df = (
        joined_df.filter("new IS NOT NULL")
        .select("new.*")
        .union(joined_df.filter("merge_action = 'kept'").select("old.*"))
        .unionByName(affected_df.filter("match_id IS NULL"))
    )
    changed_df = joined_df.filter("merge_action <> 'kept' AND NOT already_stored")
    added_df, removed_df = (
        changed_df.filter(isnotnull(struct_col)).select(f"{struct_col}.*")
        for struct_col in ("new", "old")
    )
    table.update(lambda _: PartitionRewrite(lambda _: output_df, added_df, removed_df))

    updated_df = table.read()
    actions = joined_df.filter("new IS NOT NULL").select("match_id", "merge_action")
    labelled_df = updated_df.filter(partition_filter).join(actions, "match_id", "left")
    merged_df = labelled_df.unionByName(
        updated_df.filter(~partition_filter), allowMissingColumns=True
    )
    # Each incoming match is now exactly one row, so 'kept' rows can be counted without a join.
    kept_count_df = updated_df.selectExpr("'kept'", f"count(*) - {actions.count()}")
    counts = actions.groupBy("merge_action").count().union(kept_count_df)
    return JobResult(
        merged_df.fillna({"merge_action": "kept"}),
        collect_and_log_summary("Merged", counts),
    )


def _join_with_merge_action(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Full outer join target (``old``) and source (``new``) rows, adding a ``merge_action`` per ID.

    Each row from either side appears once. All steps share one shuffle on ``match_id``.
    """
    row_struct = struct(*MATCH_COLUMNS)
    id_window = Window.partitionBy("match_id")
    old_df = target_df.select("match_id", row_struct.alias("old")).select(
        "*",
        row_number().over(id_window.orderBy("match_id")).alias("copy_no"),
        count("*").over(id_window).alias("n_rows"),
        (F.min("old").over(id_window) == F.max("old").over(id_window)).alias("alike"),
    )
    action_expr = """CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted'
        WHEN alike AND old <=> new THEN 'unchanged' ELSE 'updated' END"""
    return old_df.join(
        source_df.select("match_id", row_struct.alias("new")), "match_id", "full"
    ).select(
        "match_id",
        "old",
        expr("if(copy_no > 1, NULL, new) AS new"),
        expr(f"{action_expr} AS merge_action"),
        expr("old <=> new AND n_rows <=> 1 AS already_stored"),
    )


def reload_season(table: PartitionedTable, raw_df: DataFrame, season: int) -> DataFrame:
    """Overwrite one season's partitions with the current raw matches and return the full table.

    Leagues with no snapshot data for that season keep their existing rows.
    """
    table.replace_partitions(
        get_current_matches(raw_df).filter(col("season") == season)
    )
    return table.read()

"""Hive-style partitioned tables (``column=value`` folders) with partition-level updates.

All changes use Spark's partition overwrite. Each table assumes a single writer, and any Parquet
reader sees exactly its rows. A partition whose last row is deleted retains a zero-row file.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    to_json,
)
from pyspark.sql.types import StructType

from matchlake import filesystem
from matchlake.schemas import MATCHES_SCHEMA
from matchlake.scratch import materialize
from matchlake.session import apply_defaults
from matchlake.sources.literals import create_empty_df

# The partition column values of one partition, as strings.
Partition = tuple[str | None, ...]

_N_ID_RANGES = 32


class ChangeSet(NamedTuple):
    """A table update that deletes rows whose key is in ``removed`` and inserts ``added``."""

    key: Sequence[str]
    added: DataFrame
    removed: DataFrame
    """The key and partition columns of the rows to delete. The rows need not exist."""


class PartitionRewrite(NamedTuple):
    """An update in which the caller has already merged old and new rows, avoiding another join."""

    rows: Callable[[Column], DataFrame]
    """Returns the new content of at least the partitions that match a predicate."""
    added: DataFrame
    """The partition columns of the inserted rows."""
    removed: DataFrame
    """The partition columns of the deleted rows."""


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by low-cardinality columns, such as league and date."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()
    """The sort order within files, which enables data skipping for filters on these columns."""

    def exists(self) -> bool:
        """Return whether any partition has been written."""
        return filesystem.has_entry_with_prefix(
            self.spark, self.path, f"{self.partition_by[0]}="
        )

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        apply_defaults(self.spark)
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        return self._load().select(*self.schema.names)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table folder, materializing ``df`` before deleting existing rows."""
        df = df.select(*self.schema.names)
        self._overwrite(materialize(df) if self.exists() else df, "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self.recover()
        self._overwrite(df.select(*self.schema.names))

    def replace_where(self, df: DataFrame, predicate: Column) -> None:
        """Overwrite the partitions in ``df`` and truncate any others that match ``predicate``."""
        self.recover()
        df = df.select(*self.schema.names)
        if not self.exists():
            self._overwrite(df)
            return
        df = materialize(df)
        stale_partitions = self._partitions(
            self.read().filter(predicate)
        ) - self._partitions(df)
        self._overwrite(df)
        self._empty(stale_partitions)

    def in_partitions_of(self, df: DataFrame) -> Column:
        """Build a predicate that prunes a scan to the partitions present in ``df``."""
        return self._is_in(self._partitions(df))

    def update(
        self,
        change_fn: Callable[[DataFrame], ChangeSet | PartitionRewrite],
        change_id: str | None = None,
    ) -> None:
        """Apply the result of ``change_fn(existing_df)``, rewriting only the affected partitions.

        The new content is fully staged before any partition is overwritten. The next update
        completes an interrupted one from staging, so a failure at any point causes no data loss.
        An already applied ``change_id`` is skipped, which makes replays idempotent.
        """
        self.recover()
        if change_id is not None and self._was_applied(change_id):
            return
        existing_df = self.read()
        change = change_fn(existing_df)
        exists = self.exists()
        has_inserts_by_partition = (
            self._gains(change.added, change.removed) if exists else {}
        )
        is_affected = self._is_in(has_inserts_by_partition) if exists else lit(True)
        if isinstance(change, PartitionRewrite):
            merged_df = (
                change.rows(is_affected).filter(is_affected).select(*self.schema.names)
            )
        else:
            key, added, removed = change
            retained_df = existing_df.filter(is_affected).join(
                removed.select(*key), list(key), "left_anti"
            )
            merged_df = added.select(*self.schema.names).unionByName(retained_df)
        if change_id is None and not exists:
            self._overwrite(merged_df)
            return

        attempt_id = uuid.uuid4().hex
        staging_id = f"{change_id or attempt_id}.{attempt_id}"
        merged_df.write.parquet(self._staged(staging_id, "rows"))
        if not all(has_inserts_by_partition.values()):
            partitions_with_deletes = change.removed.select(
                *self.partition_by
            ).distinct()
            partitions_with_deletes.write.parquet(self._staged(staging_id, "shrinking"))
        filesystem.touch(self.spark, self._staged(staging_id, "complete"))
        self._apply_staged(staging_id)
        fs, staging_path = filesystem.resolve_path(self.spark, self._staged(staging_id))
        fs.delete(staging_path, True)

    def recover(self) -> None:
        """Complete any update that was interrupted after its content was fully staged."""
        for staging_id in filesystem.list_directory(self.spark, self._staged()):
            self._apply_staged(staging_id)

    def _apply_staged(self, staging_id: str) -> None:
        change_id = staging_id.rpartition(".")[0]
        staged_names = filesystem.list_directory(self.spark, self._staged(staging_id))
        if "complete" not in staged_names or self._was_applied(change_id):
            return
        staged_df = self._read_staged(staging_id, "rows")
        self._overwrite(staged_df)
        if "shrinking" in staged_names:
            partitions_with_deletes = self._partitions(
                self._read_staged(staging_id, "shrinking")
            )
            self._empty(partitions_with_deletes - self._partitions(staged_df))
        filesystem.touch(self.spark, filesystem.join(self.path, "_applied", change_id))

    def _staged(self, *segments: str) -> str:
        return filesystem.join(self.path, "_staged", *segments)

    def _read_staged(self, staging_id: str, dataset: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self._staged(staging_id, dataset)
        )

    def _was_applied(self, change_id: str) -> bool:
        return filesystem.exists(
            self.spark, filesystem.join(self.path, "_applied", change_id)
        )

    def _partition(self) -> Column:
        return array(*[col(name).cast("string") for name in self.partition_by])

    def _is_in(self, partitions: Iterable[Partition]) -> Column:
        serialized = [
            json.dumps(p, ensure_ascii=False, separators=(",", ":")) for p in partitions
        ]
        return to_json(self._partition()).isin(serialized)

    def _partitions(self, df: DataFrame) -> set[Partition]:
        return set(self._gains(df, df.limit(0)))

    def _gains(self, added: DataFrame, removed: DataFrame) -> dict[Partition, bool]:
        """Map each partition with inserts or deletes to whether it has any inserts.

        This collects one value per partition to the driver, as the scan's file listing does.
        """
        inserts, deletes = (
            df.select(*self.partition_by, lit(is_insert).alias("gains"))
            for df, is_insert in ((added, True), (removed, False))
        )
        grouped = inserts.union(deletes).groupBy(*self.partition_by)
        flags_df = grouped.agg(bool_or("gains").alias("gains")).select(
            self._partition(), "gains"
        )
        return {
            tuple(partition): has_inserts
            for partition, has_inserts in flags_df.collect()
        }

    def _overwrite(self, df: DataFrame, overwrite_mode: str = "dynamic") -> None:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        balanced_df = df.hint("rebalance", *self.partition_by)
        writer = self._writer(
            balanced_df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        )
        writer.partitionBy(*self.partition_by).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.mode("overwrite").save(self.path)

    def _empty(self, partitions: Iterable[Partition]) -> None:
        """Truncate partitions by writing zero-row files, which a partitioned write cannot do."""
        catalog = (
            self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        empty_df = create_empty_df(self.spark, self.schema).drop(*self.partition_by)
        for partition in partitions:
            segments = map(catalog.getPartitionPathString, self.partition_by, partition)
            self._writer(empty_df).mode("overwrite").save(
                filesystem.join(self.path, *segments)
            )

    def _load(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")


def hash_bucket(n_buckets: int, *keys: str) -> Column:
    """Return the hash bucket for ``keys``. ``n_buckets`` must stay fixed for a given table."""
    return pmod(F.hash(*keys), lit(n_buckets))


def id_range_filter(df: DataFrame, id_column: str) -> Column:
    """Build a range predicate covering the ids in ``df``, for data skipping on sorted files.

    It uses a few dozen narrow ranges, so that one old id among many new ones does not force a scan
    of every file in between. An IN list would, because Parquet uses only its min and max.
    """
    non_null_df = df.filter(isnotnull(id_column))
    bounds = (F.min(id_column), F.max(id_column))
    min_id, max_id = non_null_df.agg(*bounds).first()
    if min_id is None:
        return lit(False)
    width = (max_id - min_id) // _N_ID_RANGES + 1
    ranges = (
        non_null_df.groupBy(expr(f"{id_column} div {width}")).agg(*bounds).collect()
    )
    predicates = [
        f"{id_column} >= {low}L AND {id_column} <= {high}L" for _, low, high in ranges
    ]
    return expr(" OR ".join(predicates))


def match_table(
    spark: SparkSession, path: str, schema: StructType = MATCHES_SCHEMA
) -> PartitionedTable:
    """Return a match table partitioned by league and each match's own season, which may be null."""
    return PartitionedTable(
        spark, str(path), schema, ("league_code", "season"), ["match_id"]
    )

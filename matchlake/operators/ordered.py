"""Exact row numbers, running aggregates and look-back windows over groups of any size.

A standard window processes each group in a single task. Here that applies only to groups within
the size limit. Larger groups are sorted globally and split into slices, and each slice receives
only the state it needs from the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from math import ceil, inf
from typing import NamedTuple, Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc_nulls_first,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    spark_partition_id,
    struct,
)

from matchlake.functions.numbers import null_to_zero
from matchlake.operators.sizing import max_group_rows, split_by_group_size
from matchlake.operators.top import top_n_per_group
from matchlake.scratch import materialize
from matchlake.session import shuffle_partitions

SORT_INDEX = "_line"
SLICE_ID = "_slice"

# monotonically_increasing_id() is the partition ID followed by this many bits of row offset.
_ROW_BITS = 33


class RangeBounds(NamedTuple):
    """Ascending range partition boundaries (``cuts``) on a ``position`` expression.

    ``position`` must be numeric, non-null and non-decreasing in the sort order.
    """

    position: Column
    cuts: Sequence[float]

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition into one partition per range, in range order."""
        splits = [-inf, *self.cuts, inf]
        bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol="_range")
        bucketed_df = bucketizer.transform(df.withColumn("_position", self.position))
        partitioned_df = bucketed_df.repartitionById(
            len(splits) - 1, col("_range").cast("int")
        )
        return partitioned_df.drop("_position", "_range")


def compute_range_bounds(df: DataFrame, position: Column) -> RangeBounds | None:
    """Compute bounds for roughly equal-sized ranges, or None if the data is too small or skewed.

    A global sort evaluates its entire input twice, the first time only to sample range bounds.
    This function evaluates only ``position``.
    """
    n_ranges = shuffle_partitions(df.sparkSession)
    min_range_rows = max_group_rows(df.sparkSession)
    probabilities = [index / n_ranges for index in range(n_ranges)]
    quantiles = percentile_approx(position, probabilities, accuracy=20 * n_ranges)
    n_rows, lower_bounds = df.agg(count("*"), quantiles).first()
    lower_bounds = (
        lower_bounds[:: ceil(n_ranges * min_range_rows / n_rows)] if n_rows else []
    )
    return (
        RangeBounds(position, lower_bounds[1:])
        if len(set(lower_bounds)) == len(lower_bounds) > 1
        else None
    )


def _sort_and_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_cols: Sequence[str] = ("*",),
    bounds: RangeBounds | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Sort globally and materialize the rows with a monotonically increasing ``SORT_INDEX``.

    Without ``bounds``, the input partition ID is the last range partitioning key. It spreads
    identical rows over many tasks and, unlike a random salt, is deterministic across task retries.
    """
    if bounds:
        partitioned_df = bounds.deal(df)
    else:
        salted_df = df.withColumn("_origin", spark_partition_id())
        partitioned_df = salted_df.repartitionByRange(*order_by, "_origin").drop(
            "_origin"
        )
    sort_index = monotonically_increasing_id().alias(SORT_INDEX)
    indexed_df = partitioned_df.sortWithinPartitions(*order_by).select(
        *output_cols, sort_index
    )
    return materialize(indexed_df, partition_by, gathered=True)


def assign_slices(
    df: DataFrame, order_by: Sequence[Column | str], max_rows: int
) -> DataFrame:
    """Add ``SORT_INDEX`` and a ``SLICE_ID`` shared by at most ``max_rows`` consecutive rows."""
    return _sort_and_index(df, order_by).withColumn(
        SLICE_ID, expr(f"{SORT_INDEX} div {max_rows}")
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    row_number_col: str,
    output_cols: Sequence[str] = ("*",),
    bounds: RangeBounds | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Select ``output_cols`` and add consecutive, 1-based global row numbers in sort order.

    Each sorted partition numbers its own rows, offset by the sizes of the preceding partitions.
    Only one count per partition is collected to the driver. If ``df`` is expensive to compute,
    pass ``bounds`` from ``compute_range_bounds``.

    The ``partition_by`` columns lead the sort order and partition the materialized output.
    """
    indexed_df = _sort_and_index(
        df, [*partition_by, *order_by], output_cols, bounds, partition_by
    )
    partition_id = shiftright(SORT_INDEX, _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_array = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    row_number = get(offset_array, partition_id) + col(SORT_INDEX).bitwiseAND(
        2**_ROW_BITS - 1
    )
    return indexed_df.withColumn(row_number_col, row_number).drop(SORT_INDEX)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by keys and ordered within each group, ready for window calculations.

    Calls can be chained, and for groups within the size limit the chain shares one shuffle::

        OrderedGroups.of(log, ["team"], order).numbered("game_no").running(F.sum, won=wins).rows()

    Only interchangeable rows should tie in the sort order.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        costly: bool = False,
    ) -> Self:
        """Check the group sizes with ``split_by_group_size``, and slice the large groups."""
        small_df, large_df, slice_rows = split_by_group_size(df, keys, costly)
        sliced = (
            None
            if large_df is None
            else assign_slices(large_df, [*keys, *order_by], slice_rows)
        )
        return cls(keys, order_by, small_df, sliced)

    def rows(self) -> DataFrame:
        """Return all rows, with the columns added so far."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(SORT_INDEX, SLICE_ID))

    def numbered(self, row_number_col: str) -> Self:
        """Add a 1-based row number within each group."""
        whole = self.whole.withColumn(
            row_number_col, F.row_number().over(self._within_group()).cast("long")
        )
        if self.sliced is None:
            return replace(self, whole=whole)

        # Sort indexes are consecutive within a slice, so one offset per slice gives row numbers.
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        offset = (
            null_to_zero(F.sum("n_rows").over(preceding_slices)) + 1 - col("first_line")
        )
        join_key = struct(*self.keys, SLICE_ID).alias("_address")
        offsets = (
            self.sliced.groupBy(*self.keys, SLICE_ID)
            .agg(count("*").alias("n_rows"), F.min(SORT_INDEX).alias("first_line"))
            .select(join_key, offset.alias(row_number_col))
        )
        sliced = (
            self.sliced.select("*", join_key)
            .join(materialize(offsets), "_address")
            .withColumn(row_number_col, col(row_number_col) + col(SORT_INDEX))
            .drop("_address")
        )
        return replace(self, whole=whole, sliced=sliced)

    def running(self, agg_fn: Callable[[str], Column], **values: Column) -> Self:
        """Add a running aggregate of each named value, from the group's first row to the current.

        ``agg_fn`` must give the full result when applied to partial results, like sum, max or last.
        """

        def with_running_aggregates(
            df: DataFrame, window: WindowSpec, frame_end: int = 0
        ) -> DataFrame:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return df.withColumns({name: agg_fn(name).over(frame) for name in values})

        whole = with_running_aggregates(
            self.whole.withColumns(values), self._within_group()
        )
        if self.sliced is None:
            return replace(self, whole=whole)

        # Prepend a seed row (null sort index) to each slice with the preceding slices' aggregate.
        df = self.sliced.withColumns(values)
        per_slice = df.groupBy(*self.keys, SLICE_ID).agg(
            *[agg_fn(name).alias(name) for name in values]
        )
        seed_rows = with_running_aggregates(per_slice, self._across_slices(), -1)
        seeded_df = df.unionByName(seed_rows, allowMissingColumns=True)
        sliced = with_running_aggregates(seeded_df, self._within_slice()).filter(
            isnotnull(SORT_INDEX)
        )
        return replace(self, whole=whole, sliced=materialize(sliced))

    def looking_back(
        self, lookback: int, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> Self:
        """Add ``build_columns(window)``, which may read at most ``lookback`` preceding rows."""
        whole = self.whole.withColumns(build_columns(self._within_group()))
        if self.sliced is None:
            return replace(self, whole=whole)
        sliced = (
            self.sliced.withColumn("_own", lit(True))
            .unionByName(
                self._rows_before_slices(max(lookback, 1)), allowMissingColumns=True
            )
            .withColumns(build_columns(self._within_slice()))
            .filter("_own")
            .drop("_own")
        )
        return replace(self, whole=whole, sliced=materialize(sliced))

    def _rows_before_slices(self, lookback: int) -> DataFrame:
        """Return copies of the ``lookback`` rows preceding each slice, tagged with that slice's ID.

        Only a slice's trailing rows can be needed later, possibly by several short slices.
        """
        trailing_rows = top_n_per_group(
            self.sliced, [*self.keys, SLICE_ID], [desc(SORT_INDEX)], lookback
        )
        lookahead_window = (
            Window.partitionBy(*self.keys).orderBy(SORT_INDEX).rowsBetween(1, lookback)
        )
        return (
            trailing_rows.withColumn(
                "_next", collect_set(SLICE_ID).over(lookahead_window)
            )
            .withColumn(SLICE_ID, explode(array_except("_next", array(SLICE_ID))))
            .drop("_next")
        )

    def _within_group(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_ID)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_ID).orderBy(
            asc_nulls_first(SORT_INDEX)
        )


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str = "rank",
) -> DataFrame:
    """Rank rows from 1 within ``keys``, or globally without keys. Ties get distinct ranks."""
    if not keys:
        return add_row_numbers(df, order_by, rank_col)
    return OrderedGroups.of(materialize(df), keys, order_by).numbered(rank_col).rows()

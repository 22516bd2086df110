"""Skew detection: check whether each group is small enough for a single task."""

from collections.abc import Sequence
from math import isqrt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from matchlake.scratch import materialize

MAX_GROUP_ROWS = "spark.matchlake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000

_N_HASH_BUCKETS = 2**20
_LISTED_BUCKETS = 4_096
_MAX_STRETCH = 100


class SizeSplit(NamedTuple):
    """Rows split by group size. Each group is entirely in either ``small`` or ``large``."""

    small: DataFrame
    """Groups guaranteed to be within the size limit."""
    large: DataFrame | None
    """The remaining groups, or None if there are none."""
    slice_rows: int
    """Maximum rows of a large group to assign to one task."""


def max_group_rows(spark: SparkSession) -> int:
    """Return the per-task row limit for a group, from the ``MAX_GROUP_ROWS`` setting."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], costly: bool = False
) -> SizeSplit:
    """Isolate the groups that are too large for one task. Null keys form groups too.

    One pass over the key columns counts rows per hash bucket, giving an upper bound for every
    group in the bucket. Only the ``_LISTED_BUCKETS`` largest buckets are collected. If that many
    exceed the limit, it is raised to twice the smallest of them, capped at ``_MAX_STRETCH`` times
    its configured value. A small group may be classified as large, which affects performance but
    not correctness.

    With ``costly``, ``df`` is materialized before the split to avoid computing it for both outputs.
    """
    limit = max_group_rows(df.sparkSession)
    bucket_expr = (
        f"pmod(xxhash64({', '.join(f'`{key}`' for key in keys)}), {_N_HASH_BUCKETS})"
    )
    bucket_sizes = df.groupBy(expr(f"{bucket_expr} AS bucket")).count()
    top_buckets = dict(bucket_sizes.orderBy(desc("count")).take(_LISTED_BUCKETS))
    min_top_size = min(top_buckets.values(), default=0)
    if len(top_buckets) == _LISTED_BUCKETS and min_top_size > limit:
        limit = min(2 * min_top_size, _MAX_STRETCH * limit)
    # Use larger slices for very large groups, so one summary row per slice also fits in a task.
    slice_rows = max(limit, isqrt(max(top_buckets.values(), default=0)))
    if min_top_size > limit:
        return SizeSplit(df.limit(0), df, slice_rows)

    oversized_buckets = [
        str(bucket_id) for bucket_id, count in top_buckets.items() if count > limit
    ]
    if not oversized_buckets:
        return SizeSplit(df, None, slice_rows)
    if costly:
        df = materialize(df)
    is_large = expr(f"{bucket_expr} IN ({', '.join(oversized_buckets)})")
    return SizeSplit(df.filter(~is_large), df.filter(is_large), slice_rows)

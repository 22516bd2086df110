"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col`` if given.

    Spark also applies a small row number limit before the shuffle (a partial
    ``WindowGroupLimit``), so even a skewed group shuffles only ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = df.withColumn("_place", row_number).filter(f"_place <= {int(n)}")
    if rank_col:
        top_df = top_df.withColumn(rank_col, col("_place").cast("bigint"))
    return top_df.drop("_place")


def latest_per_group(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group by ``version_cols``. Nulls count as oldest."""
    return top_n_per_group(
        df, keys, [desc_nulls_last(name) for name in version_cols], 1
    )

"""Deterministic, size-limited stratified sampling for training classifiers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, row_number, xxhash64

_DRAWS = 2**40


def sample_per_label(
    examples: DataFrame, label_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per label, numbered from 1 in ``draw``.

    ``examples`` has the columns ``label`` and ``text``, and ``label_counts`` gives its row count
    per label. Sampling is by text hash, so it is independent of ids and partitioning. Only about
    ``2 * sample_size`` texts per label are shuffled.
    """
    thresholds = [
        _DRAWS * min(1.0, (2 * sample_size + 20) / count)
        for count in label_counts.values()
    ]
    threshold = map_from_arrays(lit(list(label_counts)), lit(thresholds))[col("label")]
    text_hash = pmod(xxhash64("text"), lit(_DRAWS))
    sample_rank = row_number().over(
        Window.partitionBy("label").orderBy(text_hash, "text")
    )
    candidates = examples.filter(text_hash < threshold).distinct()
    return candidates.withColumn("draw", sample_rank).filter(col("draw") <= sample_size)

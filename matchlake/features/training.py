"""Labelled examples with a chronological train/test split to prevent data leakage."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    isnull,
    lit,
    percentile_approx,
    when,
)

from matchlake.features.form import FEATURES, get_form_sort_keys
from matchlake.functions.matches import RESULTS, time_position
from matchlake.operators.ordered import compute_range_bounds, add_row_numbers
from matchlake.operators.scopes import expand_scopes
from matchlake.operators.selection import finished, filter_not_null

TRAIN_FRACTION = Fraction(4, 5)
MIN_EXAMPLES = 10

# Match columns included in each example alongside the features and the label.
_MATCH_FACT_COLUMNS = (
    "match_id",
    "match_date",
    "league_code",
    "season",
    "home_goals",
    "away_goals",
    "result",
)


class NotEnoughDataError(ValueError):
    """Raised when there are too few complete matches to train on."""


@dataclass(frozen=True)
class TimeSplit:
    """Chronological train/test split of ``count`` examples ordered by ``row_no``.

    ``share`` is the fraction used for training, starting from the earliest example.
    """

    examples: DataFrame
    count: int
    share: Fraction = TRAIN_FRACTION

    @property
    def n_train(self) -> int:
        """The number of training examples, rounded down."""
        return int(self.count * self.share)

    @property
    def n_test(self) -> int:
        """The number of held-out examples."""
        return self.count - self.n_train

    @property
    def train(self) -> DataFrame:
        """The training set, containing the earliest examples."""
        return self.examples.filter(f"row_no <= {self.n_train}")

    @property
    def test(self) -> DataFrame:
        """The held-out test set, containing the latest examples."""
        return self.examples.filter(f"row_no > {self.n_train}")

    def tagged(self) -> DataFrame:
        """Return all examples with a ``split`` column set to 'train' or 'test'."""
        split_expr = f"if(row_no <= {self.n_train}, 'train', 'test') AS split"
        return self.examples.selectExpr("*", split_expr)


def with_label(features_df: DataFrame) -> DataFrame:
    """Drop ``with_form`` rows with null features and encode the result, if any, as ``label``."""
    label = array_position(lit(list(RESULTS)), col("result")) - 1
    return filter_not_null(features_df, FEATURES).withColumn("label", label.cast("int"))


def get_labelled_examples(features_df: DataFrame) -> DataFrame:
    """Return ``with_form`` rows with a result and all features, encoding the result as ``label``."""
    return filter_not_null(with_label(features_df), ["result"])


def example_sort_position(features_df: DataFrame) -> Column:
    """Return a chronological sort key from -1 to 3 that puts rows with a null result last."""
    return time_position(features_df) + when(isnull("result"), 2).otherwise(0)


def number_feature_rows(
    features_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Materialize the ``with_form`` rows with no null features, adding a chronological ``row_no``.

    Rows without a result have a null ``label`` and sort last, so labelled examples are numbered
    contiguously. The output includes ``extra_columns`` alongside the example columns.
    """
    match_columns = [
        name for name in _MATCH_FACT_COLUMNS if name in features_df.columns
    ]
    output_columns = [*match_columns, *FEATURES, "label", *extra_columns]
    sort_position = example_sort_position(features_df)
    sort_keys = [sort_position, *get_form_sort_keys(features_df)]
    range_bounds = compute_range_bounds(features_df, sort_position)
    return add_row_numbers(
        with_label(features_df), sort_keys, "row_no", output_columns, range_bounds
    )


def number_examples(features_df: DataFrame) -> DataFrame:
    """Return the labelled ``with_form`` rows, materialized with a chronological ``row_no``."""
    return filter_not_null(number_feature_rows(features_df), ["label"])


def temporal_split(
    features_df: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> TimeSplit:
    """Number labelled ``with_form`` rows chronologically and split exactly at ``train_fraction``."""
    return split_numbered(number_feature_rows(features_df), train_fraction)


def split_numbered(
    numbered_df: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> TimeSplit:
    """Build a temporal split from rows already materialized by ``number_feature_rows``."""
    examples = filter_not_null(numbered_df, ["label"])
    count = examples.count()
    if count < MIN_EXAMPLES:
        raise NotEnoughDataError(
            f"Training needs {MIN_EXAMPLES} complete matches, found {count}"
        )
    return TimeSplit(examples, count, train_fraction)


def estimate_split_cutoffs(
    matches: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Estimate each scope's ``train_fraction`` quantile of kick-off time for matches with a result.

    Runs in a single pass without a sort. Use it when a date-based split is sufficient.
    """
    return (
        expand_scopes(finished(matches, ["result", "match_date"]))
        .groupBy("scope")
        .agg(
            F.count("*").alias("n_matches"),
            F.min("match_date").alias("first_date"),
            percentile_approx("match_date", float(train_fraction)).alias("cutoff"),
            F.max("match_date").alias("last_date"),
        )
    )

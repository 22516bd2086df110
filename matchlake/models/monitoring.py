"""Evaluation of served predictions against actual match results."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    forall,
    get,
    isnotnull,
    last,
    lit,
    trunc,
    when,
)

from matchlake.features.fixtures import FIXTURE_KEYS
from matchlake.functions.dates import utc_day
from matchlake.functions.matches import RESULTS, result_is
from matchlake.models.classifiers import PROBABILITIES
from matchlake.operators.ordered import OrderedGroups
from matchlake.operators.selection import finished


def served_accuracy(served: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute counts and accuracy metrics for served predictions by league, model and UTC month.

    A prediction is valid if all three probabilities are in [0, 1]. It is evaluated against the first
    finished match of its pairing that kicked off after it was served, with no time limit. This
    as-of join unions predictions with results and scans each pairing in reverse time order, which
    avoids joining each prediction to every later match.
    """
    pairing_keys = ["league_code", *FIXTURE_KEYS]
    predictions = served.distinct().withColumnRenamed("served_at", "moment")
    results = finished(matches, [*pairing_keys, "match_date", "result"]).selectExpr(
        *pairing_keys, "match_date AS moment", "match_id", "result"
    )
    # Sort predictions first on timestamp ties, so they only pick up strictly later kickoffs.
    reverse_time_order = [
        desc("moment"),
        isnotnull("result"),
        desc_nulls_first("match_id"),
        desc("result"),
    ]
    with_outcomes = (
        OrderedGroups.of(
            predictions.unionByName(results, allowMissingColumns=True),
            pairing_keys,
            reverse_time_order,
        )
        .running(partial(last, ignorenulls=True), outcome=col("result"))
        .rows()
        .filter("result IS NULL")
        .withColumn("result", col("outcome"))
    )

    probabilities = array(*PROBABILITIES)
    is_valid = forall(probabilities, lambda p: p.between(0, 1))
    is_scored = is_valid & isnotnull("result")
    predicted_index = (
        array_position(probabilities, array_max(probabilities)).cast("int") - 1
    )
    errors = [
        col(name) - result_is(result).cast("int")
        for name, result in zip(PROBABILITIES, RESULTS)
    ]
    metrics = {
        "accuracy": (get(lit(list(RESULTS)), predicted_index) == col("result")).cast(
            "int"
        ),
        "baseline": result_is("H").cast("int"),
        "brier": sum(error * error for error in errors),
    }
    month = trunc(utc_day("moment"), "month").alias("month")
    return with_outcomes.groupBy("league_code", "model", month).agg(
        count("*").alias("n_answers"),
        count_if(is_valid).alias("n_usable"),
        count_if(is_scored).alias("n_scored"),
        *[avg(when(is_scored, value)).alias(name) for name, value in metrics.items()],
    )

"""Tests that training examples get exact row numbers without redundant passes over the matches."""

from random import Random

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, udf

from matchlake.features.form import (
    FEATURES,
    get_form_sort_keys,
    get_latest_form,
    build_model_features,
)
from matchlake.features.training import get_labelled_examples, number_examples
from matchlake.models.classifiers import fit_logistic
from matchlake.models.predictions import History
from matchlake.operators.ordered import compute_range_bounds
from tests.building import utc_timestamp, match
from tests.comparing import assert_same_rows, values


@pytest.fixture(scope="module")
def matches(matches_of):
    """Build three leagues with duplicate rows, null teams, and tied, very early or null kick-offs."""
    rng, rows = Random(5), []
    for match_id in range(1, 601):
        teams = rng.sample([*"ABCDEFGHIJKLMNO", None], 2)
        goals = rng.randrange(4), rng.randrange(3)
        rows.append(
            match(match_id, *teams, *goals, league_code=rng.choice(["PL", "007", "SA"]))
        )
    for row in rows[::10]:
        row["match_date"] = rng.choice(
            [None, utc_timestamp("1890-01-01"), utc_timestamp("2026-01-01")]
        )
    return matches_of(rows + rows[::25])


def test_form_features_use_one_window_operator_per_side(matches, capsys):
    build_model_features(matches).explain()
    assert capsys.readouterr().out.count("Window [") == 2


def test_examples_are_computed_once_and_numbered_in_time_order(
    spark, matches, max_group_rows
):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("double")
    def count_calls(value):
        udf_calls.add(1)
        return value

    max_group_rows(100)
    features_df = build_model_features(matches)
    instrumented_df = features_df.withColumn(
        "away_form", count_calls.asNondeterministic()("away_form")
    )
    actual_df = (
        number_examples(instrumented_df)
        .orderBy("row_no")
        .select("row_no", "match_id", *FEATURES)
    )
    assert udf_calls.value <= features_df.count()
    expected_df = (
        get_labelled_examples(features_df)
        .orderBy(get_form_sort_keys(features_df))
        .select("match_id", *FEATURES)
    )
    assert actual_df.collect() == [
        (row_no, *row) for row_no, row in enumerate(expected_df.collect(), start=1)
    ]


@pytest.mark.parametrize("limit", [100, 50_000])
def test_history_materializes_matches_once(
    matches, max_group_rows, monkeypatch, tmp_path, limit
):
    matches = matches.withColumn("result", expr("if(match_id % 7 = 0, NULL, result)"))
    max_group_rows(limit)
    monkeypatch.setattr("matchlake.scratch.shared_folder", lambda _: str(tmp_path))
    history = History.of(matches)
    # One table has a row per match, the other a row per team and side.
    assert len(list(tmp_path.glob("*/step-*"))) == 2
    features_df = build_model_features(matches)
    assert_same_rows(history.form, get_latest_form(features_df), 0)
    actual_df = history.split.examples.orderBy("row_no").select(
        "row_no", "match_id", *FEATURES
    )
    expected_df = (
        get_labelled_examples(features_df)
        .orderBy(get_form_sort_keys(features_df))
        .select("match_id", *FEATURES)
    )
    assert actual_df.collect() == [
        (row_no, *row) for row_no, row in enumerate(expected_df.collect(), start=1)
    ]


def test_range_partitions_are_balanced_or_fall_back_to_sort(spark, max_group_rows):
    max_group_rows(100)
    df = spark.range(3_000)
    partitioned_df = compute_range_bounds(df, col("id") ** 2).deal(df)
    partition_sizes = values(
        partitioned_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert partition_sizes == pytest.approx([1_000] * 3, abs=150)
    assert compute_range_bounds(df, expr("double(least(id, 500))")) is None
    assert compute_range_bounds(df.limit(0), col("id") ** 2) is None


def test_fit_logistic_scans_examples_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("int")
    def assign_label(row_no):
        udf_calls.add(1)
        return row_no % 3

    feature_exprs = [
        f"hash(id, {i}) % 4 / 1D AS {name}" for i, name in enumerate(FEATURES)
    ]
    examples_df = spark.range(0, 200, 1, 2).selectExpr("id AS row_no", *feature_exprs)
    fit_logistic(examples_df.withColumn("label", assign_label("row_no")), 200)
    assert udf_calls.value == 200

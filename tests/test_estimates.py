"""Tests for the approximate queries against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from matchlake.definitions import render_definition
from matchlake.features.queries import approx_split_cutoff
from matchlake.quality.queries import approx_dataset_counts, approx_result_delay
from matchlake.quality.snapshots import estimate_distinct_counts
from tests.comparing import records, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_raw_rows(data_dir: str) -> list[dict]:
    return records(
        run_sql(
            data_dir, render_definition("typed_matches", render_definition("raw_texts"))
        )
    )


def assert_near_quantile(
    estimate, population: list, quantile: float, relative_error: float
) -> None:
    sorted_values = sorted(population)
    assert estimate in sorted_values
    assert (
        bisect_left(sorted_values, estimate)
        <= (quantile + relative_error) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (quantile - relative_error) * len(sorted_values) - 1
    )


def test_distinct_counts(spark, folder):
    columns_by_metric = {
        "n_matches": ["match_id"],
        "n_teams": ["home_team", "away_team"],
        "n_referees": ["referee"],
        "n_venues": ["venue"],
    }
    rows = read_raw_rows(folder)
    actual = records(approx_dataset_counts(spark, folder))
    assert {stats["scope"] for stats in actual} == {
        "All",
        *(row["league_code"] for row in rows),
    }
    for stats in actual:
        scope_rows = [
            row for row in rows if stats["scope"] in ("All", row["league_code"])
        ]
        assert stats["n_rows"] == len(scope_rows)
        for metric, columns in columns_by_metric.items():
            exact = len(
                {row[column] for row in scope_rows for column in columns} - {None}
            )
            assert stats[metric] == pytest.approx(exact, rel=0.05)


def test_distinct_counts_above_sketch_size(spark):
    raw_df = spark.range(400_000).selectExpr(
        "id % 300000 AS id", "string(id % 7) AS league_code"
    )
    overall = estimate_distinct_counts(raw_df).filter("scope = 'All'").first()
    assert (overall.n_matches, overall.n_teams) == (pytest.approx(300_000, rel=0.03), 0)


def test_split_cutoffs(spark, folder):
    kick_offs = defaultdict(list)
    for row in records(
        run_sql(
            folder,
            render_definition("both_scopes", render_definition("finished_matches")),
        )
    ):
        if row["result"] and row["match_date"]:
            kick_offs[row["scope"]].append(row["match_date"])
    actual = {
        stats["scope"]: stats for stats in records(approx_split_cutoff(spark, folder))
    }
    assert actual.keys() == kick_offs.keys()
    for scope, timestamps in kick_offs.items():
        exact = {
            "n_matches": len(timestamps),
            "first_date": min(timestamps),
            "last_date": max(timestamps),
        }
        assert exact.items() <= actual[scope].items()
        assert_near_quantile(actual[scope]["cutoff"], timestamps, 0.8, 0.002)


def test_result_delays(spark, folder):
    rows = read_raw_rows(folder)
    first_run_date = min(row["run_date"] for row in rows)
    delays_by_league = defaultdict(lambda: defaultdict(list))
    for row in rows:
        has_id_and_date = row["match_id"] is not None and row["match_date"] is not None
        if (
            has_id_and_date
            and row["status"] == "FINISHED"
            and row["match_date"].date() >= first_run_date
        ):
            seconds = (row["landed_at"] - row["match_date"]) // timedelta(seconds=1)
            delays_by_league[row["league_code"]][row["match_id"]].append(seconds)

    actual = {
        stats["league_code"]: stats
        for stats in records(approx_result_delay(spark, folder))
    }
    assert actual and actual.keys() == delays_by_league.keys()
    for league, stats in actual.items():
        delays = [min(seconds) for seconds in delays_by_league[league].values()]
        assert (stats["n_matches"], stats["max_seconds"]) == (len(delays), max(delays))
        for percentile in (50, 90, 99):
            assert_near_quantile(
                stats[f"p{percentile}_seconds"], delays, percentile / 100, 0.005
            )

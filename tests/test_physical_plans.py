"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from matchlake.cli import discover_queries
from matchlake.features.fixtures import with_stored_form
from matchlake.features.form import MEASURES
from matchlake.session import using_settings

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query_name: str, **options) -> str:
        QUERIES[query_name](spark, sample_dir, **options).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_filters_are_pushed_down_and_columns_are_pruned(plan_of):
    plan = plan_of("weekly_goals")
    assert "EqualTo(status,FINISHED)" in plan and "venue" not in plan
    assert re.search(
        r"PushedFilters: .*LessThan\(match_date", plan_of("matches_in_date_range")
    )


@pytest.mark.parametrize(
    "name", ["overview_kpis", "weekly_goals", "standings_per_90", "team_results"]
)
def test_league_filter_is_pushed_down(plan_of, name):
    assert "EqualTo(league_code,SA)" in plan_of(name, league="SA")


def test_team_and_side_filter_is_pushed_down(plan_of):
    assert "EqualTo(away_team,Ash)" in plan_of("team_results", team="Ash", side="away")


def test_unused_nested_fields_are_pruned(plan_of):
    schema = re.search(r"ReadSchema: (.*)", plan_of("score_corrections"))[1]
    assert (
        "full_time" in schema and "half_time" not in schema and "referees" not in schema
    )


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("normalize_matches", 0),
        ("team_appearances", 0),
        ("head_to_head", 1),
        ("match_change_history", 1),
        ("overall_form_features", 1),
        ("team_streaks", 1),
        ("standings_per_90", 2),
        ("latest_team_form", 3),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    plan_of, name, n_shuffles
):
    plan = plan_of(name)
    assert (
        count_plan_operators(plan, "Scan"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, n_shuffles)
    assert not re.search("Python|Pandas|SinglePartition|Cartesian|NestedLoop", plan)


def test_superseded_versions_are_dropped_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 1, Partial", plan_of("goals_per_matchday"))


@pytest.mark.parametrize(
    ("name", "n_parses"),
    [
        ("response_unwrap", 2),
        ("raw_file_audit", 1),
        ("fetch_outcome_report", 1),
        ("season_mismatch_audit", 1),
    ],
)
def test_plan_avoids_redundant_json_parsing(plan_of, name, n_parses):
    plan = plan_of(name)
    assert (plan.count("lengthOfJsonArray("), plan.count("from_json(")) == (1, n_parses)
    assert count_plan_operators(plan, "Scan") == 1 and (
        name != "response_unwrap" or not count_plan_operators(plan, "Exchange")
    )
    # The Python UDF and the parsing of its output apply only to bodies Spark's parser rejected.
    assert (
        count_plan_operators(plan, "ArrowEvalPython")
        == plan.count("read_exactly(CASE WHEN reread")
        == 1
    )
    assert not re.search(r"parseJson\((?!lambda)", plan)


def test_hot_team_key_triggers_skew_join(spark, capsys):
    fixtures_df = spark.range(0, 30_000, 1, 6).selectExpr(
        "id",
        "if(id % 5 > 0, 'Hub', string(id)) AS home_team",
        "string(id) AS away_team",
    )
    measure_exprs = [f"1D AS {name}" for name in MEASURES]
    form_df = spark.range(300).selectExpr(
        "string(id) AS team", "explode(array('home', 'away')) AS side", *measure_exprs
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with using_settings(spark, skew_join_conf):
        joined_df = with_stored_form(fixtures_df, form_df, keep_unknown=True)
        assert joined_df.toArrow().num_rows == 30_000
    joined_df.explain()
    assert re.search(r"SortMergeJoin\(skew=true\) \[home_team", capsys.readouterr().out)

"""Tests that compare each query expressible in SQL with its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from matchlake.cli import discover_queries
from matchlake.definitions import render_definition, list_definition_names
from tests.comparing import assert_same_rows, run_sql

QUERIES = discover_queries()

# Maps each job to the SQL definition of its output table.
JOB_OUTPUTS = {
    "season_ingest_job": "ingested_matches",
    "curated_table_build": "file_matches",
    "serving_cache_export": "exported_matches",
    "daily_ingest_job": "daily_matches",
    "curated_upsert": "merged_matches",
    "season_reload": "reloaded_matches",
    "full_refresh_job": "refreshed_standings",
    "league_dashboard_job": "standings_page",
    "sql_report_job": "status_overview",
    "adhoc_sql_query": "scoreline_counts",
    "incremental_ingest_stream": "current_match_table",
    "stream_live_standings": "live_standings",
    "stream_weekly_goals": "league_weeks",
    "stream_team_form": "current_team_form",
    "stream_fetch_sessions": "fetch_sessions",
}
SQL_DEFINITION_NAMES = {
    name: name for name in sorted(QUERIES) if name in list_definition_names()
} | JOB_OUTPUTS

# Queries that switch execution strategy when a group is too large for a single task.
SIZE_CHECKED_QUERIES = [
    "form_features",
    "latest_team_form",
    "match_change_history",
    "overall_form_features",
    "point_in_time_fixture_form",
    "season_standings",
    "served_prediction_accuracy",
    "standings_progression",
    "stream_fetch_sessions",
    "team_results",
    "team_streaks",
    "top_attacks",
]


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    return run_sql(data_dir, render_definition(SQL_DEFINITION_NAMES[name]))


@pytest.fixture(scope="module")
def results(request, spark):
    """Return a future per selected test case. Queries run concurrently, as each mostly waits."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["data"]),
        )
        for item in request.session.items
        if item.originalname == "test_result"
    ]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


@pytest.mark.parametrize("name", SIZE_CHECKED_QUERIES)
def test_splitting_large_groups_preserves_results(
    spark, awkward_dir, max_group_rows, name
):
    max_group_rows(4)
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_reference_query(name, awkward_dir)
    )

"""Tests for batch job overwrite scope, idempotency and failure recovery."""

import re
from datetime import date

import pytest

from matchlake import filesystem
from matchlake.plans import daily, export, ingest, merge, queries, refresh, statements
from matchlake.schemas import MATCH_COLUMNS
from matchlake.session import run_concurrently
from matchlake.sources.partitioned import PartitionedTable, match_table
from matchlake.sources.tables import read_matches
from tests.building import (
    write_data_folder,
    entry,
    write_files,
    utc_timestamp,
    match,
    make_response,
    sighting,
)
from tests.comparing import assert_same_rows, list_data_files, values


def test_ingestion_preserves_other_leagues_and_seasons(responses_of, tmp_path):
    first_batch = [
        make_response(1, [entry(1)]),
        make_response(2, [entry(2)], league_code="SA"),
    ]
    ingest.ingest_seasons(responses_of(first_batch), str(tmp_path))
    other_league_files = list_data_files(tmp_path / "curated/league_code=SA")

    second_batch = [
        make_response(3, [entry(1, year=2025), entry(3, status="TIMED", season=None)]),
        make_response(4, [entry(4)], league_code="SA"),
        make_response(5, [entry(5)], requested_season=2025),
        make_response(6, [entry(6)], league_code="PD", http_status=403),
    ]
    result = ingest.ingest_seasons(
        responses_of(second_batch), str(tmp_path), [2024], ["PL", "PD"]
    )
    assert values(result.table, "match_id", "season") == [
        (1, 2025),
        (2, 2024),
        (3, None),
    ]
    assert list_data_files(tmp_path / "curated/league_code=SA") == other_league_files
    assert result.summary == [
        {"league_code": "PD", "n_rows": 0, "n_finished": 0},
        {"league_code": "PL", "n_rows": 2, "n_finished": 1},
    ]


@pytest.mark.parametrize(
    "name", ["raw_snapshot_landing", "season_ingest_job", "full_refresh_job"]
)
def test_result_is_independent_of_response_arrival_order(spark, tmp_path, name):
    newer = make_response(
        1, [entry(1, (2, 0))], fetched_at=utc_timestamp("2025-03-02T20:00")
    )
    older = make_response(2, [entry(1, (0, 0), status="IN_PLAY")])
    batches = [[newer], [older, make_response(3, [entry(2)], competition_id=2)]]

    def run_batches(lake_name: str, ordered_batches: list[list[dict]]):
        for index, responses in enumerate(ordered_batches):
            data_dir = write_data_folder(
                tmp_path / f"{lake_name}-{index}", api_responses=responses
            )
            result = getattr(queries, name)(spark, data_dir, str(tmp_path / lake_name))
        return result.toArrow()

    scenarios = {
        "at once": [batches[0] + batches[1]],
        "late": batches,
        "in order": batches[::-1],
    }
    expected, *others = run_concurrently(
        spark, lambda args: run_batches(*args), scenarios.items()
    )
    for result in others:
        assert_same_rows(result, expected)


def test_build_overwrites_only_written_partitions_and_rejects_empty_input(
    spark, tmp_path
):
    def run_build(name: str, files: dict):
        input_dir = write_files(tmp_path / name, files)
        return export.build_curated_table(spark, input_dir, str(tmp_path / "lake"))

    run_build("first", {"raw/PL/a.json": [entry(1), entry(2, year=2025)]})
    result = run_build("second", {"raw/PL/a.json": [entry(3), entry(3, (None, None))]})
    assert values(result.table, "match_id") == [2, 3, 3]
    assert (result.summary[0]["with_score"], result.summary[0]["without_score"]) == (
        1,
        1,
    )
    with pytest.raises(ValueError, match="empty table"):
        run_build("third", {"raw/PL/a.json": []})


def test_export_overwrites_previous_output_unless_empty(spark, tmp_path):
    output_dir = str(tmp_path / "serving")

    def run_export(name: str, files: dict):
        return export.export_serving_table(
            spark, write_files(tmp_path / name, files), output_dir
        )

    run_export("first", {"raw/PL/a.json": [entry(1)], "raw/BL1/a.json": [entry(2)]})
    result = run_export("second", {"raw/PL/a.json": [entry(3)], "raw/PD/a.json": []})
    assert {row["scope"]: row["n_leagues"] for row in result.summary} == {
        "All": 1,
        "PL": 1,
    }
    with pytest.raises(ValueError, match="Nothing to export"):
        run_export("third", {"raw/PL/a.json": [entry(None)]})
    assert values(read_matches(spark, output_dir), "match_id", "league_code") == [
        (3, "PL")
    ]
    league_df = spark.read.parquet(
        f"{output_dir}/curated_matches.parquet/league_code=PL"
    )
    assert values(league_df, "match_id") == [3]
    combined_df = spark.read.parquet(f"{output_dir}/curated_matches.parquet")
    assert tuple(combined_df.columns) == MATCH_COLUMNS and combined_df.count() == 1


def test_daily_run_overwrites_only_its_own_partition(raw_of, tmp_path):
    rows = [
        sighting(2, 1),
        sighting(3, 1, utc_date="2025-03-03T01:00:00+02:00"),
        sighting(3, 2),
        sighting(4, 3, teams=("A", "A"), utc_date="2025-03-03"),
    ]
    daily.ingest_days(raw_of(rows), str(tmp_path), date(2025, 3, 3), date(2025, 3, 5))
    march_dir = tmp_path / "daily_curated/year=2025/month=03"
    other_day_files = list_data_files(march_dir / "day=02")
    for _ in range(2):
        curated_df = daily.ingest_days(raw_of(rows), str(tmp_path), date(2025, 3, 2))
    assert values(curated_df, "match_id", "month", "day") == [
        (1, "03", "01"),
        (1, "03", "02"),
    ]
    assert list_data_files(march_dir / "day=02") == other_day_files
    assert not (march_dir / "day=03").exists()
    assert (tmp_path / "daily_raw/year=2025/month=03/day=03").exists()


@pytest.mark.parametrize("days", [(1, 2), (2, 1)])
def test_daily_job_preserves_partitions_from_other_inputs(spark, tmp_path, days):
    for day in days:
        rows = [sighting(day + 1, day, utc_date=f"2025-03-0{day}")]
        queries.daily_ingest_job(
            spark,
            write_data_folder(tmp_path / str(day), raw_matches=rows),
            str(tmp_path),
        )
    for zone in ("daily_raw", "daily_curated"):
        assert values(spark.read.parquet(str(tmp_path / zone)), "day") == [1, 2]


@pytest.fixture
def stored(spark, matches_of, tmp_path) -> PartitionedTable:
    common_fields = {"match_date": utc_timestamp("2025-03-01T15:00"), "season": 2024}
    rows = [
        *[match(1, "A", "B", 1, 0, **common_fields)] * 2,
        match(2, "A", "B", season=2022),
        match(3, "A", "B", 1, 0, league_code="SA", **common_fields),
        *[match(None, "A", "B", season=2024)] * 2,
    ]
    table = match_table(spark, tmp_path)
    table.replace_all(matches_of(rows))
    return table


def test_initial_load_is_rerun_only_if_incomplete(matches_of, tmp_path, stop_at):
    rows = [match(i, "A", "B", season=i) for i in (1, 2, 3)]
    stop_at(filesystem, "touch", 2)
    with pytest.raises(InterruptedError):
        merge.get_or_create_match_table(matches_of(rows[:1]), str(tmp_path))
    for seed_rows in (rows[:2], rows):
        table = merge.get_or_create_match_table(matches_of(seed_rows), str(tmp_path))
        assert values(table.read(), "match_id") == [1, 2]


INCOMING_RECORDS = [
    sighting(1, 1),
    sighting(1, 2),
    sighting(1, 3, league_code="SA"),
    sighting(1, 4),
]


def test_upsert_moves_matches_and_rewrites_only_changed_partitions(
    stored, raw_of, tmp_path
):
    unchanged_league_files = list_data_files(tmp_path / "league_code=SA")
    result = merge.upsert_matches(stored, raw_of(INCOMING_RECORDS))
    assert values(result.table, "match_id", "season", "merge_action") == [
        (1, 2024, "unchanged"),
        (2, 2024, "updated"),
        (3, 2024, "unchanged"),
        (4, 2024, "inserted"),
        *[(None, 2024, "kept")] * 2,
    ]
    action_counts = {row["merge_action"]: row["count"] for row in result.summary}
    assert action_counts == {"inserted": 1, "kept": 2, "unchanged": 2, "updated": 1}
    assert list_data_files(tmp_path / "league_code=SA") == unchanged_league_files

    all_files = list_data_files(tmp_path)
    merge.upsert_matches(stored, raw_of(INCOMING_RECORDS))
    assert list_data_files(tmp_path) == all_files


def test_upsert_avoids_join_after_diff(
    spark, matches_of, raw_of, tmp_path, staged_plans
):
    common_fields = {"match_date": utc_timestamp("2025-03-01T15:00"), "season": 2024}
    scores = [(1, 1), (1, 2), (2, 0), (2, 1), (5, 1), (5, 1)]
    table = match_table(spark, tmp_path)
    table.replace_all(
        matches_of(
            [match(i, "A", "B", goals, 0, **common_fields) for i, goals in scores]
        )
    )
    result = merge.upsert_matches(table, raw_of(INCOMING_RECORDS[:2]))
    actual = values(result.table, "match_id", "home_goals", "merge_action")
    assert actual == [(1, 1, "updated"), (2, 1, "updated"), *[(5, 1, "kept")] * 2]
    assert not re.search("Exchange|Join", staged_plans[-1])


@pytest.mark.parametrize("write", ["_overwrite", "_empty"])
def test_interrupted_upsert_does_not_lose_or_duplicate_rows(
    stored, raw_of, stop_at, write
):
    stop_at(PartitionedTable, write)
    with pytest.raises(InterruptedError):
        merge.upsert_matches(stored, raw_of(INCOMING_RECORDS))
    merge.upsert_matches(stored, raw_of(INCOMING_RECORDS))
    assert values(stored.read(), "match_id") == [1, 2, 3, 4, None, None]


def test_reload_does_not_overwrite_season_with_empty_data(stored, raw_of):
    raw_df = raw_of([sighting(1, 9), sighting(1, 8, year=2025, league_code="SA")])
    assert values(merge.reload_season(stored, raw_df, 2024), "match_id") == [2, 3, 9]
    assert values(merge.reload_season(stored, raw_df, 2022), "match_id") == [2, 3, 9]


def test_restarted_refresh_skips_completed_stages(responses_of, tmp_path, stop_at):
    responses_df = responses_of([make_response(1, [entry(1), entry(2, (2, 2))])])
    expected = refresh.full_refresh(responses_df, str(tmp_path / "straight"))

    stop_at(PartitionedTable, "replace_all", 2)
    with pytest.raises(InterruptedError):
        refresh.full_refresh(responses_df, str(tmp_path), "nightly")
    files_before = list_data_files(tmp_path / "raw") | list_data_files(
        tmp_path / "curated"
    )
    reports = refresh.full_refresh(responses_df, str(tmp_path), "nightly")
    assert (
        list_data_files(tmp_path / "raw") | list_data_files(tmp_path / "curated")
        == files_before
    )
    assert values(reports["standings"], "team", "points") == [("A", 4), ("B", 1)]
    for name in ("top_scorers", "home_advantage", "goals_per_round"):
        assert_same_rows(reports[name], expected[name])


def test_results_are_stored_per_execution(spark, matches_of, tmp_path):
    matches_df = matches_of([match(1, "A", "", 2, None)])
    script_path = tmp_path / "report.sql"
    script_path.write_text(
        "SELECT home_goals AS `a.b`, away_team, away_goals FROM matches"
    )
    first_id = statements.execute_report(matches_df, script_path, str(tmp_path))
    second_id = statements.execute_report(
        matches_df,
        "SELECT * FROM matches WHERE season = :season",
        str(tmp_path),
        {"season": 1900},
    )
    row = statements.fetch_result(spark, str(tmp_path), first_id).first().asDict()
    assert row == {"a.b": "2", "away_team": "", "away_goals": None}
    empty_df = statements.fetch_result(spark, str(tmp_path), second_id)
    assert empty_df.isEmpty() and tuple(empty_df.columns) == MATCH_COLUMNS


def test_result_allows_duplicate_columns_and_formats_timestamps_in_utc(
    spark, matches_of, tmp_path
):
    statement = """SELECT a.home_team, b.home_team, a.match_date, array(b.match_date) AS later
        FROM matches a JOIN matches b ON b.match_id = a.match_id + 1"""
    matches_df = matches_of([match(1, "A", "B"), match(2, "C", "D")])
    execution_id = statements.execute_report(matches_df, statement, str(tmp_path))
    result_df = statements.fetch_result(spark, str(tmp_path), execution_id)
    assert result_df.columns == ["home_team", "home_team", "match_date", "later"]
    assert result_df.collect() == [
        ("A", "C", "2024-01-01 00:00:00", "[2024-01-08 00:00:00]")
    ]


@pytest.mark.parametrize(
    ("statement", "reason"),
    [
        ("SELEC 1", "PARSE_SYNTAX_ERROR"),
        ("SELECT attendance FROM matches", "attendance"),
        ("SELECT home_goals / away_goals FROM matches", "DIVIDE_BY_ZERO"),
    ],
)
def test_statement_error_includes_failure_reason(
    matches_of, tmp_path, statement, reason
):
    with pytest.raises(statements.StatementError, match=re.escape(reason)):
        statements.execute_report(
            matches_of([match(1, "A", "B", 1, 0)]), statement, str(tmp_path)
        )

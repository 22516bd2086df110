"""Test streaming jobs with late data, duplicate deliveries and failures."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from matchlake import filesystem
from matchlake.features.form import get_latest_form, with_form
from matchlake.features.training import temporal_split
from matchlake.models.classifiers import fit_logistic
from matchlake.schemas import (
    API_RESPONSES_SCHEMA,
    FIXTURE_REQUESTS_SCHEMA,
    MATCHES_SCHEMA,
    RAW_MATCHES_SCHEMA,
)
from matchlake.sources.partitioned import PartitionedTable
from matchlake.streaming import matches, scoring, sessions, trends
from matchlake.streaming.jobs import read_arrivals
from tests.building import (
    match,
    make_response,
    sighting,
    build_three_team_season,
    write_parquet,
)
from tests.comparing import list_data_files, values


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory for runners that write input rows, restart a job and return its table."""
    file_ids = count()

    def make_runner(make_job, schema):
        def run_batch(*rows):
            write_parquet(
                tmp_path / "inbox" / f"{next(file_ids)}.parquet", list(rows), schema
            )
            job = make_job(
                read_arrivals(spark, tmp_path / "inbox", schema), str(tmp_path / "job")
            )
            job.catch_up()
            return job.read()

        return run_batch

    return make_runner


def test_ingestion_keeps_latest_valid_version_regardless_of_arrival_order(
    feed, tmp_path
):
    run_batch = feed(matches.incremental_ingest, RAW_MATCHES_SCHEMA)
    run_batch(sighting(2, 1), sighting(2, 2, season=None))
    moved_row = sighting(3, 1, ("2", "0"), year=2025, league_code="SA")
    run_batch(moved_row)
    files_before = list_data_files(tmp_path / "job/matches")

    stale_row = sighting(1, 1, ("9", "9"))
    newer_invalid_row = sighting(4, 2, ("-1", "0"))
    result_df = run_batch(stale_row, newer_invalid_row, moved_row)
    actual = values(result_df, "match_id", "league_code", "season", "home_goals")
    assert actual == [(1, "SA", 2025, 2), (2, "PL", None, 1)]
    assert list_data_files(tmp_path / "job/matches") == files_before


def test_live_standings_retract_superseded_results(feed):
    run_batch = feed(matches.live_standings, RAW_MATCHES_SCHEMA)
    assert values(run_batch(sighting(1, 1)), "team", "points") == [("A", 3), ("B", 0)]
    corrected_df = run_batch(sighting(2, 1, ("1", "1"), ("A", "C")))
    assert values(corrected_df, "team", "points") == [("A", 1), ("C", 1)]
    assert run_batch(sighting(3, 1, status="CANCELLED")).isEmpty()


@pytest.mark.parametrize("marker", [1, 2, 3, 4])
def test_live_standings_recover_from_failure_at_any_batch_step(feed, stop_at, marker):
    run_batch = feed(matches.live_standings, RAW_MATCHES_SCHEMA)
    run_batch(sighting(1, 1))
    stop_at(filesystem, "touch", marker)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_batch(sighting(2, 1, ("0", "2")), sighting(2, 2))
    result_df = run_batch(sighting(3, 2, ("0", "0")))
    assert values(result_df, "team", "played", "points") == [("A", 2, 1), ("B", 2, 4)]


def test_weekly_goals_count_late_and_duplicate_rows_but_not_replays(feed, stop_at):
    run_batch = feed(trends.weekly_goals, MATCHES_SCHEMA)
    run_batch(match(1, "A", "B", 2, 0), match(200, "A", "B", 1, 1))
    stop_at(filesystem, "touch", 2)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_batch(match(1, "A", "B", 2, 0))
    result_df = run_batch(match(1, "C", "D", 0, 5))
    assert values(result_df, "n_matches", "goals", "home_wins") == [
        (1, 2, 0),
        (3, 9, 2),
    ]


def test_late_match_updates_form_only_within_rolling_window(feed):
    run_batch = feed(trends.team_form, MATCHES_SCHEMA)
    run_batch(*[match(week, "A", None, 1, 0) for week in (2, 3, 5, 6, 7)])
    assert values(run_batch(match(1, "A", None, 6, 9)), "form", "goals_avg") == [
        (3.0, 1.0)
    ]
    assert values(run_batch(match(4, "A", None, 6, 9)), "form", "goals_avg") == [
        (2.4, 2.0)
    ]


@pytest.mark.parametrize(
    ("job", "schema", "n_tables"),
    [
        (matches.live_standings, RAW_MATCHES_SCHEMA, 2),
        (trends.team_form, MATCHES_SCHEMA, 1),
    ],
)
def test_single_row_batch_accesses_only_affected_buckets(
    feed, tmp_path, job, schema, n_tables
):
    def make_row(version: int, key: int) -> dict:
        if schema == MATCHES_SCHEMA:
            return match(version, f"Team {key}", None, version, 0)
        return sighting(version, key, (str(version), "0"), year=2000 + key)

    run_batch = feed(job, schema)
    run_batch(*[make_row(1, key) for key in range(20)])
    files_before = list_data_files(tmp_path / "job")
    run_batch(make_row(2, 7))
    unchanged_files = files_before & list_data_files(tmp_path / "job")
    assert len(files_before - unchanged_files) == n_tables < len(unchanged_files)

    # Corrupt the unchanged files so the next batch fails if it reads any other bucket.
    for name in unchanged_files:
        (tmp_path / "job" / name).write_text("not Parquet")
    run_batch(make_row(3, 7))


def test_late_api_call_merges_two_sessions(feed):
    run_batch = feed(sessions.fetch_sessions, API_RESPONSES_SCHEMA)
    initial_df = run_batch(
        make_response(0), make_response(120, http_status=None), make_response(181)
    )
    assert values(initial_df, "calls") == [1, 1, 1]
    merged = values(
        run_batch(make_response(60, http_status=429)), "calls", "failures", "succeeded"
    )
    assert merged == [(1, 0, True), (3, 2, False)]


def test_fixture_scoring_processes_each_request_exactly_once(feed, matches_of, stop_at):
    features_df = with_form(matches_of(build_three_team_season()))
    split = temporal_split(features_df)
    model = fit_logistic(split.train, split.n_train)
    form_df = get_latest_form(features_df)
    run_batch = feed(
        lambda requests_df, folder: scoring.fixture_scoring(
            requests_df, folder, model, form_df
        ),
        FIXTURE_REQUESTS_SCHEMA,
    )
    first_request, null_team_request, third_request = (
        {"request_id": request_id, "home_team": "Ash", "away_team": away_team}
        for request_id, away_team in enumerate(["Birch", None, "Cedar"], start=1)
    )
    run_batch(first_request, first_request)
    stop_at(PartitionedTable, "_overwrite")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_batch(null_team_request, first_request)
    predictions_df = run_batch(first_request, null_team_request, third_request)
    assert values(predictions_df, "request_id", "scored") == [
        (1, True),
        (2, False),
        (3, True),
    ]


def test_ledger_stores_only_fields_needed_for_standings(spark, feed, tmp_path):
    run_batch = feed(matches.live_standings, RAW_MATCHES_SCHEMA)
    run_batch(sighting(1, 1, venue="Old Ground"), sighting(1, 2, status="TIMED"))
    files_before = list_data_files(tmp_path / "job/standings")
    run_batch(sighting(3, 1, venue="New Ground"))
    assert list_data_files(tmp_path / "job/standings") == files_before
    ledger_df = spark.read.parquet(str(tmp_path / "job/ledger"))
    assert not {"match_date", "referee", "venue"} & set(ledger_df.columns)
    assert values(ledger_df, "match_id", "snapshot_id", "home_team") == [
        (1, 3, "A"),
        (2, 1, None),
    ]


def test_ingestion_merges_whole_rows_in_one_shuffle(feed, staged_plans):
    run_batch = feed(matches.incremental_ingest, RAW_MATCHES_SCHEMA)
    run_batch(sighting(2, 1, league_code="SA"), sighting(2, 2), sighting(2, 3))
    stale_row_in_other_partition = sighting(1, 1, ("9", "9"))
    result_df = run_batch(stale_row_in_other_partition, sighting(3, 2, ("2", "0")))
    actual = values(result_df, "match_id", "league_code", "home_goals")
    assert actual == [(1, "SA", 1), (2, "PL", 2), (3, "PL", 1)]
    assert staged_plans[-1].count("Exchange") == 1 and "Join" not in staged_plans[-1]

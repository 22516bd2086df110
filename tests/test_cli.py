"""End-to-end CLI tests, from raw input to report output."""

import pytest

from matchlake.cli import main
from matchlake.schemas import MATCHES_SCHEMA
from matchlake.sources.partitioned import match_table
from tests.building import (
    write_data_folder,
    entry,
    write_files,
    match,
    make_response,
    sighting,
    write_parquet,
)
from tests.comparing import values

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("standings_board") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_exported_data_can_be_queried(spark, tmp_path, capsys):
    input_dir = write_files(
        tmp_path / "files", {"raw/PL/2025-03-02/m.json": [entry(1, (4, 0))]}
    )
    serving_dir = str(tmp_path / "serving")
    results_dir = str(tmp_path / "results")
    main(["export", "--files", input_dir, "--output", serving_dir])
    main(["query", "season_champions", "--data", serving_dir, "--output", results_dir])
    assert values(
        spark.read.parquet(f"{results_dir}/season_champions"), "champion"
    ) == ["A"]
    main(
        [
            "sql",
            "--data",
            serving_dir,
            "--text",
            "SELECT 1000 * total_goals FROM matches",
        ]
    )
    assert "4000" in capsys.readouterr().out


def test_query_accepts_parameters_as_cli_options(spark, tmp_path):
    rows = [
        match(match_id, "A", "B", 1, 0, competition_code="X", league_code="SA")
        for match_id in (1, 2, 3)
    ]
    path_args = [
        "--data",
        write_data_folder(tmp_path, curated_matches=rows),
        "--output",
        str(tmp_path),
    ]
    date_args = ["--first-day", "2024-01-02", "--last-day", "2024-01-08"]
    main(
        [
            "query",
            "matches_in_date_range",
            *path_args,
            "--competition-code",
            "X",
            *date_args,
        ]
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/matches_in_date_range"), "match_id"
    ) == [2]
    main(
        [
            "query",
            "team_results",
            *path_args,
            "--league",
            "SA",
            "--team",
            "B",
            "--side",
            "away",
        ]
    )
    assert (
        values(spark.read.parquet(f"{tmp_path}/team_results"), "outcome") == ["L"] * 3
    )


def test_upsert_into_ingested_table(spark, tmp_path):
    responses = [make_response(1, [entry(1)])]
    raw_rows = [sighting(1, 2)]
    data_dir = write_data_folder(
        tmp_path, api_responses=responses, raw_matches=raw_rows
    )
    main(["ingest", "--data", data_dir, "--lake", str(tmp_path), "--seasons", "2024"])
    main(["upsert", "--data", data_dir, "--table", str(tmp_path / "curated")])
    assert values(match_table(spark, tmp_path / "curated").read(), "match_id") == [1, 2]


def test_stream_processes_files_in_multiple_micro_batches(tmp_path):
    for week in (1, 2):
        write_parquet(
            tmp_path / f"inbox/{week}.parquet",
            [match(week, "A", "B", 1, 0)],
            MATCHES_SCHEMA,
        )
    path_args = ["--inbox", str(tmp_path / "inbox"), "--output", str(tmp_path / "job")]
    main(["stream", "weekly-goals", "--files-per-batch", "1", *path_args])
    assert (tmp_path / "job/progress/commits/1").exists()

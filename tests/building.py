"""Test data builders. All teams, people and results in the tests are fictional."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlake.schemas import TABLE_SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)


def utc_timestamp(text: str) -> datetime:
    """Parse a timezone-naive ISO string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def match(match_id, home, away, home_goals=None, away_goals=None, **changes) -> dict:
    """Build a row for a finished match. By default, match n is played in week n of 2024."""
    has_score = home_goals is not None and away_goals is not None
    goal_diff = home_goals - away_goals if has_score else None
    return {
        "match_id": match_id,
        "match_date": START + timedelta(weeks=(match_id or 1) - 1),
        "competition": "First Division",
        "competition_code": "PL",
        "season": 2023,
        "home_team": home,
        "away_team": away,
        "home_goals": home_goals,
        "away_goals": away_goals,
        "total_goals": home_goals + away_goals if has_score else None,
        "result": (
            ("H" if goal_diff > 0 else "A" if goal_diff < 0 else "D")
            if has_score
            else None
        ),
        "status": "FINISHED",
        "referee": None,
        "venue": None,
        "league_code": "PL",
    } | changes


def sighting(
    snapshot_id, match_id, score=("1", "0"), teams=("A", "B"), year=2024, **changes
):
    """Build a nested raw match row. By default, snapshot n is collected on day n of March 2025."""
    return {
        "snapshot_id": snapshot_id,
        "entry_no": match_id or 0,
        "league_code": "PL",
        "run_date": date(2025, 2, 28) + timedelta(days=snapshot_id),
        "landed_at": utc_timestamp("2025-02-28T06:00") + timedelta(days=snapshot_id),
        "id": match_id,
        "utc_date": "2025-03-01T15:00:00Z",
        "status": "FINISHED",
        "home_team": {"name": teams[0]},
        "away_team": {"name": teams[1]},
        "score": {"full_time": {"home": score[0], "away": score[1]}},
        "competition": {"id": 1, "name": "First Division", "code": "PL"},
        "season": {"start_date": f"{year}-08-09"},
    } | changes


def entry(match_id, score=(1, 0), teams=("A", "B"), year=2024, **changes) -> dict:
    """Build a match object in the provider's API format."""
    return {
        "id": match_id,
        "utcDate": "2025-03-01T15:00:00Z",
        "status": "FINISHED",
        "homeTeam": {"name": teams[0]},
        "awayTeam": {"name": teams[1]},
        "score": {"fullTime": {"home": score[0], "away": score[1]}},
        "competition": {"id": 1, "name": "First Division", "code": "PL"},
        "season": {"startDate": f"{year}-08-09"},
    } | changes


def make_response(response_id, entries=(), **changes) -> dict:
    """Build a successful response with ``entries``, fetched ``response_id`` seconds after 06:00."""
    return {
        "response_id": response_id,
        "league_code": "PL",
        "competition_id": 1,
        "requested_season": 2024,
        "run_date": date(2025, 3, 2),
        "fetched_at": utc_timestamp("2025-03-02T06:00")
        + timedelta(seconds=response_id),
        "attempt": 1,
        "season_sent": True,
        "http_status": 200,
        "body": json.dumps({"matches": list(entries)}, ensure_ascii=False),
    } | changes


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> None:
    """Write rows to a single Parquet file without using Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write the named input tables to ``folder``."""
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(folder)


def write_files(folder: Path, files: dict[str, object]) -> str:
    """Write files under ``folder``, serializing non-string bodies as JSON."""
    for key, body in files.items():
        path = folder / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            body if isinstance(body, str) else json.dumps(body), encoding="utf-8"
        )
    return str(folder)


def build_three_team_season() -> list[dict]:
    """Build 16 weekly matches: 7 home wins, 4 draws and 5 away wins, with 50 goals in total.

    Ash has eight home matches, which exceeds the form window size.
    """
    return [
        match(1, "Ash", "Birch", 0, 3),
        match(2, "Birch", "Cedar", 2, 2),
        match(3, "Cedar", "Ash", 4, 1),
        match(4, "Ash", "Cedar", 1, 0),
        match(5, "Ash", "Birch", 2, 2),
        match(6, "Birch", "Ash", 0, 1),
        match(7, "Cedar", "Birch", 1, 3),
        match(8, "Ash", "Cedar", 5, 0),
        match(9, "Birch", "Cedar", 1, 0),
        match(10, "Ash", "Birch", 0, 0),
        match(11, "Cedar", "Ash", 2, 1),
        match(12, "Ash", "Cedar", 1, 2),
        match(13, "Birch", "Ash", 3, 3),
        match(14, "Ash", "Birch", 4, 2),
        match(15, "Cedar", "Birch", 0, 1),
        match(16, "Ash", "Cedar", 2, 1),
    ]

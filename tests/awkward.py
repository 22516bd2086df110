"""Generate small random tables full of edge cases and data quality issues. All data is synthetic."""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from tests.building import (
    write_data_folder,
    entry,
    utc_timestamp,
    match,
    make_response,
    sighting,
)

# "Hub" is the hot key. The list also has two Unicode forms of one accented name, and the last two
# names sort differently by code point than by UTF-16 code unit.
TEAMS = ["Hub"] * 5 + ["hub", "Hub ", "", 'Q "B", 04', "Élan", "Élan", "Ａ", "𝐀x"]
LEAGUES = ["PL", "PL", "SA", "007"]
STATUSES = ["FINISHED"] * 7 + ["finished", "TIMED", "IN_PLAY", ""]
GOAL_TEXTS = ["0", "1", "1", "2", " 3", "3.0", "2.5", "-1", "n/a", "", None]
KICK_OFFS = [
    "2025-03-01T15:00:00Z",
    "2025-03-01T17:00:00+02:00",
    "2025-03-02T23:30:00-03:30",
    "2025-03-02T23:59:59.500Z",
    "2025-03-03T00:00:00",
    "2025-03-04",
    "2025-02-30T15:00:00Z",
    "2025",
    "TBD",
]

# Deliberately malformed JSON or documents with an unexpected structure.
BROKEN_BODIES = [
    "",
    "{}",
    "[]",
    "null",
    '{"matches":{"n":0}}',
    '{"matches":[]}',
    "<p>Wait</p>",
]


def _inject_nulls(rng: Random, row: dict, exclude: tuple[str, ...] = ()) -> dict:
    return {
        name: None if name not in exclude and rng.random() < 0.06 else value
        for name, value in row.items()
    }


def _inject_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_curated_matches(rng: Random) -> list[dict]:
    rows = [
        match(
            rng.randrange(150),
            *rng.choices(TEAMS, k=2),
            *rng.choices([-1, 0, 0, 1, 1, 2, 3, 5], k=2),
            match_date=utc_timestamp("2024-12-22T23:00")
            + timedelta(
                weeks=rng.choice([0, 1, 2, 5, 6, 12]), hours=rng.choice([0, 1, 145])
            ),
            competition=rng.choice(["First", "first", "Second"]),
            season=rng.choice([2023, 2024]),
            status=rng.choice(STATUSES),
            referee=rng.choice(["Ona", "Pim", ""]),
            venue=rng.choice(["Park", "Two\nlines", ""]),
            league_code=rng.choice(LEAGUES),
        )
        for _ in range(400)
    ]
    rows_with_nulls = [_inject_nulls(rng, row, ("league_code",)) for row in rows]
    near_duplicates = [
        row | {"league_code": "SA", "venue": "Elsewhere"}
        for row in rows_with_nulls[:25]
    ]
    score_conflicts = [
        row | {"home_goals": 4, "result": "H"} for row in rows_with_nulls[25:50]
    ]
    edge_cases = [
        match(900, "Lone", None, None, None, competition="Cup", league_code="CUP1"),
        match(901, "Idle", "Hub", status="TIMED", league_code="IDLE"),
    ]
    hot_key_rows = [match(53, "Hub", "Élan", 2, 1)] * 60
    return _inject_duplicates(
        rng,
        rows_with_nulls + near_duplicates + score_conflicts + edge_cases + hot_key_rows,
    )


def _generate_raw_matches(rng: Random) -> list[dict]:
    rows = []
    for snapshot_id in range(1, 41):
        snapshot_fields = {
            "league_code": rng.choice(LEAGUES),
            "run_date": date(2025, 3, rng.randrange(2, 6)),
            "landed_at": utc_timestamp("2025-03-02T06:00")
            + timedelta(hours=rng.randrange(300)),
        }
        for entry_no in range(10):
            row = sighting(
                snapshot_id,
                rng.choice([1, rng.randrange(80), rng.randrange(80)]),
                rng.choices(GOAL_TEXTS, k=2),
                rng.choices([*TEAMS, None], k=2),
                rng.choice([2024, 2024, 2025, "soon"]),
                entry_no=entry_no,
                utc_date=rng.choice(KICK_OFFS),
                status=rng.choice(STATUSES),
                matchday=rng.randrange(3),
                competition=_inject_nulls(
                    rng,
                    {"id": rng.randrange(3), "name": rng.choice("XY"), "code": "PL"},
                ),
                referees=rng.choice(
                    [[], [None], [{"name": None}], [{"name": "Ona"}, {}]]
                ),
                venue=rng.choice(["Park", ""]),
                **snapshot_fields,
            )
            row["score"]["half_time"] = {
                "home": rng.randrange(2),
                "away": rng.randrange(2),
            }
            rows.append(
                _inject_nulls(rng, row, ("snapshot_id", "entry_no", *snapshot_fields))
            )
    repeated_entries = [row | {"entry_no": row["entry_no"] + 10} for row in rows[::7]]
    return _inject_duplicates(rng, rows + repeated_entries)


def _generate_entries(rng: Random) -> list:
    def generate_entry():
        match_id = rng.choice([1, rng.randrange(60), rng.randrange(60)])
        fields = entry(
            rng.choice([match_id] * 5 + [str(match_id), float(match_id), "pending"]),
            rng.choices([0, 1, 2, 3.0, 2.5, "2", " 1", -1, None, True, [1]], k=2),
            rng.choices([*TEAMS, None, 1904], k=2),
            rng.choice([2024, 2024, 2025, "soon"]),
            utcDate=rng.choice(KICK_OFFS),
            status=rng.choice([*STATUSES, 7]),
            referees=rng.choice(
                [[], "Ona", ["Ona"], [{"name": "Pim"}, 3], {"name": "Ona"}]
            ),
            venue=rng.choice(["Two\nlines", {"a": {"b": {"c": {"d": {}, "D": 1}}}}]),
        )
        if rng.random() < 0.1:
            fields[rng.choice(["homeTeam", "score", "season"])] = "just text"
        if rng.random() < 0.1:
            del fields[rng.choice(list(fields))]
        return rng.choice(
            [_inject_nulls(rng, fields)] * 20 + [None, '{"id": 5}', 3, [fields]]
        )

    return [generate_entry() for _ in range(rng.randrange(1, 12))]


def _generate_body(rng: Random, document) -> str:
    text = json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    # Occasionally return truncated JSON, JSON with trailing characters, or one of BROKEN_BODIES.
    return rng.choice([text] * 9 + [text[:-9], text + " x", rng.choice(BROKEN_BODIES)])


def _generate_responses(rng: Random) -> list[dict]:
    return [
        make_response(
            response_id,
            league_code=rng.choice(LEAGUES),
            competition_id=rng.choice([1, 1, 2]),
            requested_season=rng.choice([2024, 2025]),
            run_date=date(2025, 3, rng.choice([2, 3])),
            fetched_at=utc_timestamp("2025-02-28T23:50")
            + timedelta(seconds=30 * rng.randrange(45)),
            attempt=rng.randrange(1, 4),
            season_sent=rng.random() < 0.8,
            http_status=rng.choice([200] * 6 + [299, 300, 429, None]),
            body=(
                _generate_body(rng, {"matches": _generate_entries(rng)})
                if response_id % 20
                else None
            ),
        )
        for response_id in range(70)
    ]


def _generate_files(rng: Random) -> list[dict]:
    folders = [
        "2025-03-02/",
        "2025-03-03/",
        "2025-02-30/",
        "backfill/2025-03-09/",
        "",
        "_old/",
    ]
    names = ["matches", "matches", ".hidden", "a b+c%41:é*"]
    keys = [
        f"{rng.choice(['raw'] * 9 + ['staging'])}/{rng.choice(LEAGUES)}/"
        f"{rng.choice(folders)}{rng.choice(names)}-{i}"
        f"{rng.choice(['.json'] * 9 + ['.JSON', '.json.gz'])}"
        for i in range(60)
    ]
    return [
        {
            "object_key": key,
            "landed_at": utc_timestamp("2025-03-02T06:00")
            + timedelta(hours=rng.randrange(99)),
            "body": _generate_body(rng, _generate_entries(rng)),
        }
        for key in [
            *keys,
            "raw/loose.json",
            "raw/PL/../../../up.json",
            "raw/PL//twice.json",
        ]
    ]


def _generate_requests(rng: Random) -> list[dict]:
    rows = [
        {
            "request_id": request_id,
            "league_code": rng.choice([*LEAGUES, "NONE"]),
            "home_team": rng.choice([*TEAMS, None, "Nobody"]),
            "away_team": rng.choice([*TEAMS, None, "Nobody"]),
            "requested_at": utc_timestamp("2024-12-22T23:00")
            + timedelta(weeks=rng.randrange(14)),
        }
        for request_id in range(120)
    ]
    return _inject_duplicates(rng, rows)


def _generate_served_predictions(rng: Random) -> list[dict]:
    probabilities = [0.0, 0.25, 0.25, 0.4, 0.4, 0.5, 1.0, 40.0, None]
    rows = [
        {"prediction_id": prediction_id, "served_at": request["requested_at"]}
        | {"model": rng.choice("ab")}
        | dict(zip(("p_home", "p_draw", "p_away"), rng.choices(probabilities, k=3)))
        | request
        for prediction_id, request in enumerate(_generate_requests(rng))
    ]
    return _inject_duplicates(rng, rows)


def write_tables(folder: Path, seed: int = 1) -> str:
    """Write all input tables to ``folder``. The output is deterministic for a given seed."""
    rng = Random(seed)
    return write_data_folder(
        folder,
        curated_matches=_generate_curated_matches(rng),
        raw_matches=_generate_raw_matches(rng),
        api_responses=_generate_responses(rng),
        raw_files=_generate_files(rng),
        fixture_requests=_generate_requests(rng),
        served_predictions=_generate_served_predictions(rng),
        competition_tiers=[
            {"competition": "First", "league_code": "PL", "tier": 1},
            {"competition": "first", "league_code": "PL", "tier": 1},
            {"competition": "Second", "league_code": "PL", "tier": 2},
        ],
        team_crests=[
            {"team": team, "crest_url": f"crests/{team}.svg"}
            for team in ("Hub", "Gone")
        ],
        league_names=[
            {"league_code": code, "league_name": code.lower()} for code in ("PL", "ZZ")
        ],
    )

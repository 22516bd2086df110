"""Tests for normalisation, validation and versioning against hand-computed results."""

import json
from datetime import date

from pyspark.sql.functions import col, parse_json

from matchlake.curation import versions
from matchlake.curation.normalize import normalize, normalize_entries
from matchlake.curation.validate import quarantine_invalid
from matchlake.schemas import MATCHES_SCHEMA, STRING, build_schema
from matchlake.sources.literals import create_small_df
from tests.building import entry, utc_timestamp, match, sighting
from tests.comparing import records, values

OFFICIALS = [{"name": "Ona", "type": "ASSISTANT"}, {"name": "Pim", "type": "REFEREE"}]
KICK_OFF = utc_timestamp("2025-03-01T15:00")
EXPECTED_MATCH = match(
    7, "A", "B", 3, 1, match_date=KICK_OFF, season=2024, referee="Ona", venue=" P"
)


def from_json(spark, entries: list):
    rows = [{"entry": json.dumps(item), "league_code": "PL"} for item in entries]
    json_df = create_small_df(
        spark, rows, build_schema(entry=STRING, league_code=STRING)
    )
    return normalize_entries(json_df.withColumn("entry", parse_json("entry")))


def test_raw_rows_and_json_entries_normalize_identically(spark, raw_of):
    raw_row = sighting(1, 7, (" 3", "1.0"), referees=OFFICIALS, venue=" P")
    json_entry = entry("7", (3.0, "1"), referees=OFFICIALS, venue=" P")
    assert (
        records(normalize(raw_of([raw_row])))
        == records(from_json(spark, [json_entry]))
        == [EXPECTED_MATCH]
    )


def test_malformed_field_does_not_affect_other_fields(spark):
    malformed_entry = entry(7, (3, 1), homeTeam="A", referees=["Ona"], venue=" P")
    actual = records(from_json(spark, [malformed_entry, "not an object"]))
    assert actual[0] == EXPECTED_MATCH | {"home_team": None, "referee": None}
    assert actual[1] == dict.fromkeys(MATCHES_SCHEMA.names) | {"league_code": "PL"}


def test_result_is_derived_from_goals_regardless_of_status(raw_of):
    scores = [("0", "2"), ("1", "1"), ("1", None), ("2.5", "0")]
    raw_df = raw_of(
        [
            sighting(1, match_id, score, status="IN_PLAY")
            for match_id, score in enumerate(scores)
        ]
    )
    actual = values(normalize(raw_df), "match_id", "total_goals", "result")
    assert actual == [(0, 2, "A"), (1, 2, "D"), (2, None, None), (3, None, None)]


def test_missing_source_fields_become_null_columns(raw_of):
    raw_df = raw_of([sighting(1, 7)])
    partial_df = raw_df.drop("referees", "venue", "score").withColumn(
        "competition", col("competition").dropFields("code")
    )
    normalized_df = normalize(partial_df)
    assert (
        normalized_df.dtypes
        == normalize(raw_df.limit(0)).dtypes
        == normalize(raw_df).dtypes
    )
    actual = values(
        normalized_df, "competition", "competition_code", "referee", "venue", "result"
    )
    assert actual == [("First Division", None, None, None, None)]


def test_invalid_rows_are_quarantined_with_first_reject_reason(spark, raw_of, tmp_path):
    rows = [
        sighting(1, None, utc_date="TBD"),
        sighting(1, 1, teams=("A", None), utc_date="TBD"),
        sighting(1, 2, ("-1", "0"), ("A", None)),
        sighting(1, 3, ("-1", "0"), ("A", "A")),
        sighting(1, 4, (None, "-1")),
        sighting(1, 5, ("-0.5", "n/a"), ("A", "a"), season=None),
    ]
    valid_df, _ = quarantine_invalid(normalize(raw_of(rows)), str(tmp_path))
    assert values(valid_df, "match_id") == [5]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert values(quarantine_df, "match_id", "reject_reason") == [
        (1, "bad_date"),
        (2, "missing_team"),
        (3, "same_team"),
        (4, "negative_goals"),
        (None, "missing_id"),
    ]


def test_invalid_newer_version_does_not_supersede_valid_version(raw_of):
    raw_df = raw_of(
        [sighting(1, 7), sighting(2, 7, ("2", "0")), sighting(3, 7, ("-1", "0"))]
    )
    assert values(versions.get_current_matches(raw_df), "home_goals") == [2]
    assert values(versions.get_latest_records(raw_df), "home_goals", "sightings") == [
        (-1, 3)
    ]


def test_reverted_score_appears_in_history_but_not_in_corrections(raw_of):
    scores = {1: ("1", "0"), 2: ("1.0", " 0"), 3: ("1", "1"), 4: ("1", "0")}
    raw_df = raw_of([sighting(day, 7, score) for day, score in scores.items()] * 2)
    assert values(
        versions.build_change_history(raw_df), "version_no", "valid_to", "sightings"
    ) == [
        (1, date(2025, 3, 3), 2),
        (2, date(2025, 3, 4), 1),
        (3, None, 1),
    ]
    assert versions.score_corrections(raw_df).isEmpty()

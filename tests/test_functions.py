"""Tests for column expressions against hand-computed results."""

import json
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    expr,
    lit,
    parse_json,
    repeat,
    timestamp_seconds,
    transform,
)

from matchlake.functions import dates, documents, json_scanner, numbers, parsing
from matchlake.schemas import DOUBLE, STRING, TIMESTAMP, build_schema
from matchlake.sources.literals import create_small_df
from tests.building import utc_timestamp
from tests.comparing import records


def assert_function_results(spark, function, cases: dict, data_type=STRING) -> None:
    input_df = create_small_df(
        spark, [{"value": value} for value in cases], build_schema(value=data_type)
    )
    actual = records(input_df.withColumn("answer", function(col("value"))))
    assert {row["value"]: row["answer"] for row in actual} == cases


def test_parses_whole_numbers(spark):
    valid_cases = {
        "3": 3,
        " 3": 3,
        "3.0": 3,
        "-1": -1,
        "1.0E10": 10**10,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_inputs = [
        "2.5",
        "n/a",
        "",
        "NaN",
        "Infinity",
        "3f",
        "true",
        "1e-30",
        str(2**63),
        None,
    ]
    valid_cases |= {
        "300e-2": 3,
        "0.0e-5": 0,
        "4." + "0" * 50: 4,
        "9007199254740993.0": 2**53 + 1,
    }
    invalid_inputs += [
        "2.99999999999999999999",
        "3." + "0" * 50 + "1",
        "9007199254740992.5",
        "35e-1",
        ".",
    ]
    assert_function_results(
        spark, parsing.whole_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parses_iso_timestamps(spark):
    equivalent_inputs = [
        "2025-03-01T15:00:00Z",
        "2025-03-01T15:00:00.000Z",
        "2025-03-01T15:00:00",
        "2025-03-01T15:00Z",
        "2025-03-01T17:00:00+02:00",
        "2025-03-01T17:00+0200",
        "2025-03-01T11:30:00-03:30",
        "2025-03-01 15",
        "20250301T150000Z",
        "20250301T1700+02",
    ]
    invalid_inputs = [
        "2025-02-30T15:00:00Z",
        "0000-00-00T00:00:00Z",
        "2025",
        "15:00",
        "now",
        "",
        None,
    ]
    cases = dict.fromkeys(
        equivalent_inputs, utc_timestamp("2025-03-01T15:00")
    ) | dict.fromkeys(invalid_inputs)
    cases |= {
        "2025-03-01T15:00:00,5Z": utc_timestamp("2025-03-01T15:00:00.5"),
        "2025-0301": None,
    }
    assert_function_results(
        spark,
        parsing.iso_instant,
        cases | {"2025-03-01": utc_timestamp("2025-03-01T00:00")},
    )


def test_parses_season_years(spark):
    invalid_inputs = ["unknown", "202", " 2023", "-202-01", "20.0", None]
    assert_function_results(
        spark,
        parsing.season_year,
        {"2023-08-11": 2023, "2023": 2023} | dict.fromkeys(invalid_inputs),
    )


def test_weeks_start_on_monday_in_utc(spark):
    cases = {
        utc_timestamp("2024-12-29T23:59:59"): date(2024, 12, 23),
        utc_timestamp("2024-12-30T00:00"): date(2024, 12, 30),
        utc_timestamp("1969-12-28T23:59:59.5"): date(1969, 12, 22),
        None: None,
    }
    assert_function_results(spark, dates.week_monday, cases, TIMESTAMP)


def test_iso_week_labels_use_week_based_year(spark):
    cases = {
        utc_timestamp("2024-12-30T12:00"): "2025-W01",
        utc_timestamp("2021-01-03T23:00"): "2020-W53",
    }
    assert_function_results(
        spark,
        lambda value: dates.iso_week_columns(dates.utc_day(value))[2],
        cases,
        TIMESTAMP,
    )


def test_seconds_between_rounds_down(spark):
    start = timestamp_seconds(lit(10))
    cases = {
        utc_timestamp("1970-01-01T00:00:11.9"): 1,
        utc_timestamp("1970-01-01T00:00:09.999999"): -1,
    }
    assert_function_results(
        spark, lambda end: dates.seconds_between(start, end), cases, TIMESTAMP
    )


def test_rounding_modes_differ_on_ties(spark):
    half_away_cases = {17 / 8: 2.13, -17 / 8: -2.13, 41 / 40: 1.02, None: None}
    half_even_cases = {17 / 8: 2.12, 19 / 8: 2.38, 41 / 40: 1.02, None: None}
    assert_function_results(
        spark, lambda value: numbers.round_half_away(value, 2), half_away_cases, DOUBLE
    )
    assert_function_results(
        spark, lambda value: numbers.round_half_even(value, 2), half_even_cases, DOUBLE
    )


def parse_response_bodies(
    spark, bodies: list[str | None], member: str | None = None
) -> list[tuple]:
    """Return the well-formed flag, payloads and entry IDs for each response body."""
    bodies_df = create_small_df(
        spark, [{"body": body} for body in bodies], build_schema(body=STRING)
    ).coalesce(1)
    entry_ids = transform("entries", lambda entry: documents.printed_at(entry, "$.id"))
    return (
        documents.with_entries(bodies_df, member)
        .select("well_formed", "payloads", entry_ids)
        .collect()
    )


def test_document_must_contain_exactly_one_json_value(spark):
    assert parse_response_bodies(
        spark, [' [{"id":1,"id":2.0}, "a", null]\n', "[]", "null", "{}", '""']
    ) == [
        (True, ['{"id":1,"id":2.0}', '"a"', "null"], ["2", None, None]),
        (True, [], []),
        *[(True, None, None)] * 3,
    ]
    # Intentionally malformed JSON.
    malformed = [
        "",
        " ",
        "[1",
        "[1] x",
        "[1][2]",
        "[1]]",
        "1, 2",
        "['a']",
        "[NaN]",
        "[1,]",
        None,
    ]
    malformed += [
        '[{"id":1}],"end of document"] junk',
        "[1]}",
        '[1],"body":[2]',
        '["\t"]',
    ]
    assert parse_response_bodies(spark, malformed) == [(False, None, None)] * len(
        malformed
    )


@pytest.mark.parametrize("member", [None, "matches"])
def test_entries_are_preserved_when_fields_exceed_fast_parser_limits(spark, member):
    oversized_values = [
        "9" * 1_200,
        "[" * 1_200 + "]" * 1_200,
        '{"' + "k" * 60_000 + '":1}',
    ]
    entries_per_body = [
        [f'{{"id":1,"extra":{value}}}', '{"id":2}'] for value in oversized_values
    ]
    bodies = [f"[{','.join(entries)}]" for entries in entries_per_body]
    bodies = (
        [f'{{"matches":7,"matches":{body}}}' for body in bodies] if member else bodies
    )
    assert parse_response_bodies(spark, bodies, member) == [
        (True, entries, ["1", "2"]) for entries in entries_per_body
    ]


def test_very_large_bodies_are_parsed_or_flagged_as_malformed(spark):
    entry = concat(lit('{"id":1,"note":"'), repeat(lit("x"), 2**20), lit('"},'))
    body = concat(
        expr("if(id = 0, '[', '<html>')"), repeat(entry, col("size")), lit("1]")
    )
    sizes_df = spark.range(0, 2, 1, 1).withColumn("size", expr("int(130 - 65 * id)"))
    parsed_df = documents.with_entries(sizes_df.select(body.alias("body")))
    actual = parsed_df.select("well_formed", array_size("entries")).collect()
    assert actual == [(True, 131), (False, None)]


def test_json_scanner_matches_stdlib_parser():
    rng = Random(1)
    fragments = [*"[[]]{},, 1-", '"a"', '"b":', '{"a":', "null", "0.5e1", '"\\n"', "[]"]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(8)))
        try:
            parsed = json.loads(text)
        except ValueError:
            with pytest.raises(ValueError):
                json_scanner.extract_array_elements(text)
            continue
        actual = json_scanner.extract_array_elements(text)
        expected = parsed if isinstance(parsed, list) else None
        assert (actual and list(map(json.loads, actual))) == expected
        assert json.loads(json_scanner.tamed(text)) == parsed


def test_text_at_returns_only_string_values(spark):
    cases = {'{"a": "x"}': "x", '{"a": ""}': ""} | dict.fromkeys(
        ['{"a": 1}', '{"a": {}}', "[]"]
    )
    assert_function_results(
        spark, lambda text: documents.text_at(parse_json(text), "$.a"), cases
    )

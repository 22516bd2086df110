"""Test the generic operators against plain Python, with both sliced and unsliced groups."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, shiftright

from matchlake.operators import selection, sizing
from matchlake.operators.components import connected_components
from matchlake.operators.ordered import (
    SORT_INDEX,
    SLICE_ID,
    OrderedGroups,
    assign_slices,
    add_row_numbers,
)
from matchlake.operators.reshape import flatten
from matchlake.schemas import LONG, STRING, build_schema
from matchlake.sources.literals import create_small_df
from tests.building import utc_timestamp, match
from tests.comparing import values

EVENT_SCHEMA = build_schema(key=STRING, time=LONG, amount=LONG)


@pytest.fixture(scope="module")
def events() -> list[dict]:
    rng = Random(3)
    keys = ["hot"] * 6 + [None] * 3 + list("abcdefgh")
    return [
        {"key": rng.choice(keys), "time": time, "amount": rng.choice([None, 1, 2, 7])}
        for time in rng.sample(range(1000), 200)
    ]


@pytest.mark.parametrize("limit", [1, 2, 20, 1000])
def test_window_functions_match_python_reference(spark, events, max_group_rows, limit):
    expected, amounts_by_key = [], defaultdict(list)
    for event in sorted(events, key=lambda event: event["time"]):
        amounts = amounts_by_key[event["key"]]
        recent = [amount for amount in amounts[-3:] if amount]
        amounts.append(event["amount"])
        expected.append(
            (event["time"], len(amounts), sum(filter(None, amounts)) or None, recent)
        )

    def collect_recent(window):
        return {"recent": collect_list("amount").over(window.rowsBetween(-3, -1))}

    max_group_rows(limit)
    events_df = create_small_df(spark, events, EVENT_SCHEMA)
    if limit < 3:
        # Force slices shorter than the lookback window, as can occur at partition boundaries.
        sliced_df = assign_slices(events_df, ["key", "time"], limit)
        groups = OrderedGroups(["key"], ["time"], events_df.limit(0), sliced_df)
    else:
        groups = OrderedGroups.of(events_df, ["key"], ["time"])
    assert (groups.sliced is None) == (limit == 1000)
    result = (
        groups.numbered("no")
        .running(F.sum, total=col("amount"))
        .looking_back(3, collect_recent)
    )
    assert values(result.rows(), "time", "no", "total", "recent") == expected


def test_split_by_group_size_isolates_only_large_groups(spark, events, max_group_rows):
    max_group_rows(25)
    small_df, large_df, limit = sizing.split_by_group_size(
        create_small_df(spark, events, EVENT_SCHEMA), ["key"]
    )
    assert set(values(large_df, "key")) == {"hot", None}
    assert max(Counter(values(small_df, "key")).values()) <= limit == 25
    assert small_df.count() + large_df.count() == len(events)


def test_size_limit_increases_when_all_groups_exceed_it(
    spark, max_group_rows, monkeypatch
):
    monkeypatch.setattr(sizing, "_LISTED_BUCKETS", 5)
    df = spark.range(300).selectExpr("if(id < 200, id % 20, -1) AS key")
    max_group_rows(2)
    small_df, large_df, limit = sizing.split_by_group_size(df, ["key"])
    assert (small_df.count(), set(values(large_df, "key")), limit) == (200, {-1}, 20)

    monkeypatch.setattr(sizing, "_MAX_STRETCH", 3)
    small_df, large_df, limit = sizing.split_by_group_size(df, ["key"])
    assert (small_df.count(), large_df.count(), limit) == (0, 300, 10)


def test_slice_count_does_not_exceed_rows_per_slice(spark, max_group_rows):
    max_group_rows(2)
    single_group_df = spark.range(10_000).selectExpr("id div 10000 AS key")
    assert sizing.split_by_group_size(single_group_df, ["key"]).slice_rows == 100


def test_tied_rows_are_distributed_across_tasks_and_slices(spark):
    tied_df = spark.range(0, 90_000, numPartitions=9).selectExpr(
        "id div 90000", "xxhash64(id)"
    )
    sliced_df = assign_slices(tied_df.toDF("same", "ballast"), ["same"], 500)
    assert max(values(sliced_df.groupBy(SLICE_ID).count(), "count")) <= 500
    assert (
        max(values(sliced_df.groupBy(shiftright(SORT_INDEX, 33)).count(), "count"))
        <= 40_000
    )


@pytest.mark.parametrize("count", [0, 1, 60_000])
def test_rows_are_numbered_without_gaps(spark, count):
    df = spark.range(0, count, numPartitions=5).selectExpr(
        "xxhash64(id % 40000) AS value"
    )
    numbered = values(add_row_numbers(df, ["value"], "no"), "no", "value")
    assert numbered == list(enumerate(values(df, "value"), start=1))


@pytest.mark.parametrize("limit", [3, 1000])
def test_connected_components_of_chain_star_and_pair(spark, max_group_rows, limit):
    chain = [(node, node + 1) for node in range(150)]
    star = [(200, leaf) for leaf in range(201, 260)]
    edges = [*chain, *star, (300, 301), (301, 300), (400, 400), (None, 0)]
    max_group_rows(limit)
    edges_df = create_small_df(
        spark, [{"x": x, "y": y} for x, y in edges], build_schema(x=LONG, y=LONG)
    )
    members = defaultdict(list)
    for node, component in values(connected_components(edges_df), "node", "component"):
        members[component].append(node)
    assert sorted(members.values()) == [
        list(range(151)),
        list(range(200, 260)),
        [300, 301],
    ]


def test_flatten_handles_nested_structs_and_dotted_field_names(spark):
    nested_df = spark.sql(
        "SELECT named_struct('b.c', named_struct('d', 1), 'e', array(2)) AS a"
    )
    assert flatten(nested_df, ".").first().asDict() == {"a.b.c.d": 1, "a.e": [2]}


def test_league_and_team_filters(matches_of):
    rows = [
        match(1, "A", "B"),
        match(2, "B", "A", league_code="SA"),
        match(3, "B", None),
    ]
    matches_df = matches_of(rows)
    assert values(selection.filter_by_league(matches_df, "SA"), "match_id") == [2]
    assert selection.filter_by_league(matches_df, "All").count() == 3
    assert selection.filter_by_league(matches_df.drop("league_code"), "SA").count() == 3
    assert values(selection.filter_by_team(matches_df, "A"), "match_id") == [1, 2]
    assert values(selection.filter_by_team(matches_df, "A", "away"), "match_id") == [2]
    with pytest.raises(ValueError, match="side"):
        selection.filter_by_team(matches_df, "A", "neutral")


def test_date_range_includes_start_and_end_dates(matches_of):
    times = ["04-30T23:59:59", "05-01T00:00", "05-02T23:59:59.999999", "05-03T00:00"]
    rows = [
        match(i, "A", "B", match_date=utc_timestamp(f"2024-{ts}"))
        for i, ts in enumerate(times)
    ]
    filtered_df = selection.filter_by_competition_dates(
        matches_of(rows), "PL", date(2024, 5, 1), date(2024, 5, 2)
    )
    assert values(filtered_df, "match_id") == [1, 2]

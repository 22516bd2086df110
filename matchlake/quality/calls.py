"""Audits of API calls to the data provider."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode_outer,
    expr,
    transform,
    when,
)

from matchlake.functions.documents import starts_with_json_object, printed_at
from matchlake.functions.numbers import null_to_zero, totals
from matchlake.functions.parsing import season_year
from matchlake.sources.responses import FETCH_KEYS, is_success, with_matches

# Call type -> SQL condition for the calls to count.
_CALL_TYPE_CONDITIONS = {
    "calls": "true",
    "retries": "attempt > 1",
    "rate_limited": "http_status = 429",
    "network_errors": "http_status IS NULL",
    "fallbacks": "NOT season_sent",
}


def summarize_fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Count each league's API calls by type and fetches by outcome (with data, empty or failed).

    A fetch is classified by its best response. It counts as failed if no call returned a
    well-formed JSON object.
    """
    json_body = when(is_success() & starts_with_json_object("body"), col("body"))
    n_entries = null_to_zero(array_size("entries"))
    fetches = (
        with_matches(responses.withColumn("body", json_body))
        .groupBy(*FETCH_KEYS)
        .agg(
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _CALL_TYPE_CONDITIONS.items()
            ],
            F.max(when(col("well_formed"), n_entries)).alias("most_listed"),
        )
    )
    return fetches.groupBy("league_code").agg(
        *totals(*_CALL_TYPE_CONDITIONS),
        expr("count_if(most_listed > 0) AS fetches_with_data"),
        expr("count_if(most_listed = 0) AS fetches_empty"),
        expr("count_if(most_listed IS NULL) AS fetches_failed"),
    )


def find_season_mismatches(responses: DataFrame) -> DataFrame:
    """Count matches outside the requested season, per response and returned season.

    The fallback after a rejected call omits the season, so the provider returns its current one.
    """
    seasons = transform(
        "entries", lambda entry: season_year(printed_at(entry, "$.season.startDate"))
    )
    group_keys = [
        "response_id",
        "found_season",
        "league_code",
        "requested_season",
        "season_sent",
    ]
    return (
        with_matches(responses.filter(is_success()))
        .withColumn("seasons", seasons)
        .withColumn("n_listed", array_size("seasons").cast("bigint"))
        .withColumn("found_season", explode_outer("seasons"))
        .filter("found_season <> requested_season")
        .groupBy(*group_keys)
        .agg(count("*").alias("mismatched"), F.max("n_listed").alias("entries"))
    )

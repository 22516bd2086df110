"""The log of API calls to the data provider, one row per call with its status and body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, isnotnull

from matchlake.functions.documents import with_entries
from matchlake.operators.top import latest_per_group
from matchlake.sources.entries import explode_payloads

# Columns that identify a fetch. Retries, fallbacks and same-day reruns share the same key.
FETCH_KEYS = ("league_code", "competition_id", "requested_season", "run_date")

# Columns that order the responses for one fetch key; the highest values identify the latest.
CALL_ORDER = ("fetched_at", "response_id")


def is_success(status_column: str = "http_status") -> Column:
    """Check for a 2xx HTTP status. A null status (network failure) evaluates to false."""
    return isnotnull(status_column) & col(status_column).between(200, 299)


def with_matches(responses: DataFrame) -> DataFrame:
    """Parse each body's ``matches`` array into ``entries`` using ``with_entries``."""
    return with_entries(responses, "matches")


def explode_responses(responses: DataFrame) -> DataFrame:
    """Return one row per entry of every successful response. Failed responses are dropped."""
    return explode_payloads(with_matches(responses.filter(is_success()))).select(
        "response_id",
        "entry_no",
        "league_code",
        "requested_season",
        "run_date",
        "match_id",
        "status",
        "payload",
    )


def latest_snapshots(responses: DataFrame) -> DataFrame:
    """Return the latest successful, non-empty response per fetch key, ignoring later failures."""
    valid_df = with_matches(responses.filter(is_success())).filter(
        array_size("entries") > 0
    )
    return latest_per_group(valid_df.select(*responses.columns), FETCH_KEYS, CALL_ORDER)

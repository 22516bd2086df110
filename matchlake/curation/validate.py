"""Validation rules for normalized matches.

Null goals, seasons, competitions and statuses are expected and do not fail validation.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchlake.sources.tables import store_report

# Reject reasons and their SQL predicates, in evaluation order.
REJECT_RULES = {
    "missing_id": "match_id IS NULL",
    "bad_date": "match_date IS NULL",
    "missing_team": "home_team IS NULL OR away_team IS NULL",
    "same_team": "home_team = away_team",
    "negative_goals": "home_goals < 0 OR away_goals < 0",
}

_REJECT_REASON = "CASE {} END".format(
    " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECT_RULES.items()
    )
)


class ValidationResult(NamedTuple):
    """Matches split into valid rows and rejected rows with a ``reject_reason``."""

    valid: DataFrame
    rejected: DataFrame


def with_reject_reason(matches: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first rule that a row fails, or null if it is valid."""
    return matches.withColumn("reject_reason", expr(_REJECT_REASON))


def filter_valid_matches(matches: DataFrame) -> DataFrame:
    """Return the rows that pass all validation rules."""
    return matches.filter(f"{_REJECT_REASON} IS NULL")


def quarantine_invalid(matches: DataFrame, output_dir: str) -> ValidationResult:
    """Split valid from rejected rows, writing rejects with reasons to ``output_dir``/quarantine."""
    rejected_df = with_reject_reason(matches).filter("reject_reason IS NOT NULL")
    return ValidationResult(
        filter_valid_matches(matches),
        store_report(rejected_df, output_dir, "quarantine"),
    )

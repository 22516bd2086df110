"""Job results and summary logging."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class JobResult(NamedTuple):
    """A job's output, read back from storage, and its summary metrics."""

    table: DataFrame
    summary: list[dict]


def collect_and_log_summary(title: str, metrics: DataFrame) -> list[dict]:
    """Collect and log a job's summary, which has at most one row per league or change type."""
    summary = [row.asDict() for row in sorted(metrics.collect())]
    for record in summary:
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in record.items()),
        )
    return summary

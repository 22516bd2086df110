"""UTC date and week expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    extract,
    floor,
    format_string,
    lit,
    lpad,
    month,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekofyear,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return timestamp_seconds(unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def week_monday(instant: Column | str) -> Column:
    """Return the date of the Monday that starts a timestamp's UTC week."""
    return trunc(utc_day(instant), "week")


def iso_week_columns(date: Column | str) -> list[Column]:
    """Return ``iso_year``, ``iso_week`` and ``label`` columns (e.g. 2025-W01 for 2024-12-30)."""
    year = extract(lit("YEAROFWEEK"), date)
    week = weekofyear(date)
    label = format_string("%d-W%02d", year, week)
    return [year.alias("iso_year"), week.alias("iso_week"), label.alias("label")]


def date_partition_columns(date: Column) -> dict[str, Column]:
    """Return zero-padded ``year``, ``month`` and ``day`` partition columns for a date."""
    return {
        "year": lpad(F.year(date).cast("string"), 4, "0"),
        "month": lpad(month(date).cast("string"), 2, "0"),
        "day": lpad(dayofmonth(date).cast("string"), 2, "0"),
    }


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    micros = (unix_micros(end) - unix_micros(start)).cast("decimal(20, 0)")
    return floor(micros / MICROS_PER_SECOND).cast("bigint")

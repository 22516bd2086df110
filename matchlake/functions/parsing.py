"""Lenient parsers for provider strings. Invalid values become null instead of raising errors."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring,
    when,
)

# Components of an ISO 8601 timestamp, in extended or basic format.
_DATE_PATTERN = r"(?!0000)(\d{4})(-?)(\d\d)\2(\d\d)"
_TIME_PATTERN = r"(\d\d)(?:(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d+))?)?)?"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}({_TIMEZONE_PATTERN})?)?\z"
)

# Captures the integer digits, fractional digits and exponent.
_DECIMAL_PATTERN = r"\A\s*[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d{1,3}))?\s*\z"


def whole_number(text: Column) -> Column:
    """Parse text such as ``3``, `` 3``, ``3.0`` or ``-1`` as a bigint; null if not an integer.

    The check inspects the digits directly, since any numeric type would round 2.99...9.
    """
    int_digits, frac_digits, exponent = (
        regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    point_position = length(int_digits) + coalesce(exponent.try_cast("int"), lit(0))
    last_nonzero = length(rtrim(concat(int_digits, frac_digits), lit("0")))
    is_integer = text.rlike(_DECIMAL_PATTERN) & (
        last_nonzero <= greatest(point_position, lit(0))
    )
    from_decimal = when(is_integer, text.try_cast("decimal(38, 0)").try_cast("bigint"))
    return coalesce(text.try_cast("bigint"), from_decimal)


def iso_instant(text: Column) -> Column:
    """Parse ISO 8601 text as a timestamp; null for malformed input or invalid dates.

    Offsets are honoured. The time zone defaults to UTC and the time to midnight. The patterns
    reject partial values that Spark's cast would otherwise accept, such as ``2025`` or ``15:00``.
    """
    extended = regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$3-$4T$5:$7:$8.$9$10")
    zero_filled = regexp_replace(extended, r"(?<=[T:.])(?!\d)", "00")
    with_zone = regexp_replace(zero_filled, r"\.\d+\z", "$0Z")
    normalized = when(text.rlike(_UTC_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_zone
    )
    return normalized.try_cast("timestamp")


def season_year(start_date: Column) -> Column:
    """Return the season's start year, or null unless ``start_date`` begins with four digits."""
    return when(start_date.rlike(r"\A\d{4}"), substring(start_date, 1, 4)).cast(
        "bigint"
    )

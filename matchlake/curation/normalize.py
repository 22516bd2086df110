"""Normalize nested rows or JSON entries to the typed match schema.

Both paths return one row per input row, leave strings unchanged and convert missing or
unparseable values to null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_add
from pyspark.sql.types import ArrayType, StructType

from matchlake.functions.documents import printed_at, text_at
from matchlake.functions.matches import result_of
from matchlake.functions.parsing import iso_instant, season_year, whole_number
from matchlake.schemas import MATCH_COLUMNS

# Source of each match column: (path in a nested row, path in the provider's JSON).
# A 0 in a row path selects the first element of an array.
_SOURCE_PATHS = {
    "match_id": ("id", "$.id"),
    "match_date": ("utc_date", "$.utcDate"),
    "competition": ("competition.name", "$.competition.name"),
    "competition_code": ("competition.code", "$.competition.code"),
    "season": ("season.start_date", "$.season.startDate"),
    "home_team": ("home_team.name", "$.homeTeam.name"),
    "away_team": ("away_team.name", "$.awayTeam.name"),
    "home_goals": ("score.full_time.home", "$.score.fullTime.home"),
    "away_goals": ("score.full_time.away", "$.score.fullTime.away"),
    "status": ("status", "$.status"),
    "referee": ("referees.0.name", "$.referees[0].name"),
    "venue": ("venue", "$.venue"),
}

_COLUMN_PARSERS = {
    "match_id": whole_number,
    "match_date": iso_instant,
    "season": season_year,
    "home_goals": whole_number,
    "away_goals": whole_number,
}


def normalize(raw_df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Extract the match columns from nested raw rows, passing through ``extra_columns``.

    A source field missing from the input schema produces a null column.
    """
    column_exprs = {
        name: _parse_column(name, _get_nested_field(raw_df.schema, path).cast("string"))
        for name, (path, _) in _SOURCE_PATHS.items()
    }
    if dict(raw_df.dtypes).get("id") == "bigint":
        column_exprs["match_id"] = col("id")
    return _select_match_columns(raw_df, column_exprs, extra_columns)


def normalize_entries(
    entries: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Extract the match columns from the JSON ``entry`` variant, passing through ``extra_columns``.

    A malformed field becomes null without affecting the others. Numeric strings are accepted.
    """
    column_exprs = {
        name: _parse_column(
            name, (printed_at if name in _COLUMN_PARSERS else text_at)("entry", path)
        )
        for name, (_, path) in _SOURCE_PATHS.items()
    }
    return _select_match_columns(entries, column_exprs, extra_columns)


def _parse_column(name: str, text: Column) -> Column:
    return _COLUMN_PARSERS[name](text) if name in _COLUMN_PARSERS else text


def _get_nested_field(schema: StructType, path: str) -> Column:
    """Return the field at a dotted path, or null if the path is not in the schema."""
    data_type, expression = schema, ""
    for segment in path.split("."):
        if segment == "0" and isinstance(data_type, ArrayType):
            data_type = data_type.elementType
            expression = f"get({expression}, 0)"
        elif isinstance(data_type, StructType) and segment in data_type.names:
            data_type = data_type[segment].dataType
            expression = f"{expression}.{segment}".lstrip(".")
        else:
            return lit(None)
    return F.expr(expression)


def _select_match_columns(
    df: DataFrame, column_exprs: Mapping[str, Column], extra_columns: Sequence[str]
) -> DataFrame:
    column_exprs = {
        **column_exprs,
        "league_code": _get_nested_field(df.schema, "league_code").cast("string"),
    }
    home_goals = col("home_goals")
    away_goals = col("away_goals")
    return (
        df.select(
            *extra_columns, *[expr.alias(name) for name, expr in column_exprs.items()]
        )
        .withColumns(
            {
                "total_goals": try_add(home_goals, away_goals),
                "result": result_of(home_goals, away_goals),
            }
        )
        .selectExpr(*extra_columns, *MATCH_COLUMNS)
    )

"""Reshaping transformations that need no shuffle."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from matchlake.functions.matches import outcome_for, points_for


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into columns named by field path. Arrays are left unchanged."""
    return df.selectExpr(
        *[
            f"{'.'.join(map(quoted, path))} AS {quoted(separator.join(path))}"
            for path in leaf_paths(df.schema)
        ]
    )


def leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    """Yield the path of every non-struct field, in schema order."""
    for field in schema.fields:
        if isinstance(field.dataType, StructType):
            yield from ((field.name, *path) for path in leaf_paths(field.dataType))
        else:
            yield (field.name,)


def quoted(name: str) -> str:
    """Quote a column name so that any dots or backticks in it are read literally."""
    return "`" + name.replace("`", "``") + "`"


def unpivot_sides(
    df: DataFrame, **column_pairs: tuple[Column | str, Column | str]
) -> DataFrame:
    """Unpivot named (home, away) column pairs into two rows, with ``side`` 'home' and 'away'."""
    is_home = col("side") == "home"

    def to_column(value: Column | str) -> Column:
        return col(value) if isinstance(value, str) else value

    side_cols = {
        name: when(is_home, to_column(home)).otherwise(to_column(away))
        for name, (home, away) in column_pairs.items()
    }
    return df.selectExpr("*", "explode(array('home', 'away')) AS side").withColumns(
        side_cols
    )


def appearances(matches: DataFrame) -> DataFrame:
    """Return two rows per match, one from each team's perspective, keeping the match columns."""
    return unpivot_sides(
        matches,
        team=("home_team", "away_team"),
        opponent=("away_team", "home_team"),
        goals_for=("home_goals", "away_goals"),
        goals_against=("away_goals", "home_goals"),
        outcome=(outcome_for("home"), outcome_for("away")),
        points=(points_for("home"), points_for("away")),
    )

"""Helpers for comparing Spark results with reference SQL results and with each other."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlake.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(statement).to_arrow_table()


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def _normalize_value(column: str, value):
    if column == "payload":
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), repr(
            [round(v, 6) + 0 if isinstance(v, float) else 0 for v in row]
        )

    rows = [
        tuple(_normalize_value(*cell) for cell in row.items())
        for row in table.to_pylist()
    ]
    return sorted(rows, key=sort_key)


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same columns and rows, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        rows_match = all(
            _values_match(left, right, tolerance)
            for left, right in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual.column_names}\nfound  {actual_row}\nwanted {expected_row}"


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples (scalars for one column), sorted with nulls last."""
    rows = [tuple(row.values()) for row in records(df.select(*columns))]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def list_data_files(folder: Path) -> set[str]:
    """Return the relative paths of the Spark part files under ``folder``."""
    return {str(path.relative_to(folder)) for path in folder.rglob("part-*")}

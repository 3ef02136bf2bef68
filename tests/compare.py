"""Compare Spark results against reference DuckDB queries."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from flawtrail.sources.schemas import TABLES
from flawtrail.sources.tables import get_table_path


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(get_table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return list(result.columns), [
            tuple(map(_normalize_value, row)) for row in result.fetchall()
        ]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, converting timezone-aware timestamps to naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, using floats only as tiebreakers because they may differ slightly."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            repr(value) if isinstance(value, list) else value
            for value in row
            if not isinstance(value, float)
        ]
        return [(value is not None, value) for value in non_floats], [
            value for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` matches the query's column names and rows, including duplicates, and return the row count."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    actual = collect_sorted_rows(df)
    for actual_row, expected_row in zip(actual, sort_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"first difference:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)
    return len(actual)

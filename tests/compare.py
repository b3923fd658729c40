"""Compare results as multisets of rows, with a tolerance for floating-point summation order."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from sensorlake.sources.captures import CAPTURE_SCHEMAS


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries, with timestamps converted to naive UTC."""
    return [
        {name: _normalise_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, with timestamps converted to naive UTC."""
    return [tuple(row.values()) for row in records(df)]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(None if isinstance(value, float) else value) for value in row]
    floats = [
        (math.isnan(v), 0 if math.isnan(v) else float(f"{v:.9g}"))
        for v in row
        if isinstance(v, float)
    ]
    return non_floats, [isinstance(value, float) for value in row], floats


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that both sides contain the same rows, including duplicates, in any order."""
    left, right = (
        sorted(
            collect_tuples(side) if isinstance(side, DataFrame) else side, key=_sort_key
        )
        for side in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(left, right)
        if len(a) != len(b) or not all(map(_values_equal, a, b))
    ]
    assert len(left) == len(
        right
    ), f"{len(left)} rows instead of {len(right)}; first differences: {mismatches[:2]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; first (actual, expected): {mismatches[:2]}"


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the captured tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in CAPTURE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, may_be_empty: bool = False
) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    columns, rows = run_sql(data_dir, query)
    assert rows or may_be_empty, "the statement gives no rows to compare"
    assert df.columns == columns
    assert_same_rows(df, rows)

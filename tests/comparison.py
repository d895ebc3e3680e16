"""Helpers for comparing Spark results with their DuckDB specifications."""

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from funnelhouse.sources.readers import source_path
from funnelhouse.sources.schemas import ALL_SCHEMAS
from funnelhouse.specifications import specification


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with every source registered as a view."""
    connection = duckdb.connect()
    for name in (*ALL_SCHEMAS, "masters_next"):
        connection.read_parquet(source_path(source_dir, name)).create_view(name)
    return connection


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows of a DataFrame as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = collect_tuples(df.select(key, *columns))
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def _mask_floats(row: tuple) -> tuple:
    return tuple("<float>" if isinstance(value, float) else value for value in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point error."""
    actual_counts, expected_counts = (
        Counter(map(_mask_floats, rows)) for rows in (actual, expected)
    )
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} of {len(actual)} rows unexpected: {sorted(unexpected, key=repr)[:3]}\n"
        f"{missing.total()} of {len(expected)} rows missing: {sorted(missing, key=repr)[:3]}"
    )

    def sort_rows(rows: list[tuple]) -> list[tuple]:
        return sorted(rows, key=lambda row: (repr(_mask_floats(row)), repr(row)))

    if any("<float>" in row for row in actual_counts):
        for left, right in zip(sort_rows(actual), sort_rows(expected)):
            float_pairs = ((a, b) for a, b in zip(left, right) if isinstance(a, float))
            assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in float_pairs), (
                left,
                right,
            )


def assert_matches_specification(df: DataFrame, name: str, source_dir: str) -> None:
    """Assert that `df` is non-empty and has the columns and rows of the named SQL specification."""
    with connect(source_dir) as connection:
        expected = connection.sql(specification(name))
        assert df.columns == expected.columns
        assert (rows := collect_tuples(df)), "an empty result proves nothing"
        assert_same_rows(rows, expected.fetchall())

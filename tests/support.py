"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from collections import defaultdict
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``source_dir`` registered as views."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def run_sql(source_dir: str, sql: str) -> pyarrow.Table:
    with connect(source_dir) as connection:
        return pyarrow.table(connection.sql(sql))


def fetch_rows(source_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(source_dir, sql).to_pylist()]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as a sorted list of tuples, with nulls last."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows, key=lambda row: [(value is None, _sort_key(value)) for value in row]
    )


def _sort_key(value):
    return round(value, 7) if isinstance(value, float) else value


def assert_same_table(actual: pyarrow.Table, expected: pyarrow.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sort_rows(zip(*(t[name].to_pylist() for name in actual.column_names)))
        for t in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str) -> None:
    assert_same_table(df.toArrow(), run_sql(source_dir, sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def brute_force_page_rank(edge_weights: dict[tuple, int], iterations: int) -> dict:
    adjacency = defaultdict(dict)
    for (a, b), weight in edge_weights.items():
        adjacency[a][b] = adjacency[b][a] = weight
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85
            * sum(
                scores[n] * w / sum(adjacency[n].values())
                for n, w in neighbours.items()
            )
            for node, neighbours in adjacency.items()
        }
    return scores

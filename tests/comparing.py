"""Helpers for running SQL definitions in DuckDB and comparing results, ignoring row order."""

import math
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa

from tallyhouse.sql_definitions import build_sql_definition


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def get_reference_rows(name: str, data_dir: str) -> list[SimpleNamespace]:
    """Return the rows of a SQL definition as input for a pure Python reference implementation."""
    return [
        SimpleNamespace(**row)
        for row in run_sql(build_sql_definition(name), data_dir).to_pylist()
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Floats use a tolerance; other values must match exactly."""
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    ), f"{actual.schema}\n-- expected --\n{expected.schema}"
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual_counts, expected_counts = (
        Counter(_to_tuples(table.select(exact_columns))) for table in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"

    sort_keys = [(name, "ascending") for name in exact_columns]
    float_rows = (
        _to_tuples(table.sort_by(sort_keys).drop_columns(exact_columns))
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*float_rows):
        for left, right in zip(actual_row, expected_row):
            matches = (
                left is right
                if None in (left, right)
                else math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            )
            assert matches, f"{actual_row} differs from {expected_row}"

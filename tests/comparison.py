"""Helpers for order-insensitive row comparison and for running the reference SQL queries."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from getsuji.definitions import build_sql_definition
from getsuji.sources.archive import SCHEMAS


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    """Run the query's reference SQL in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(build_sql_definition(query_name)).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding errors cannot reorder rows with distinct keys."""
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def _values_match(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(left.type):
        matches = pc.less_equal(
            pc.abs(pc.subtract(left, right)),
            pc.add(pc.multiply(pc.abs(right), 1e-9), 1e-12),
        )
    else:
        matches = pc.equal(left, right)
    return pc.coalesce(matches, pc.and_(left.is_null(), right.is_null())).to_numpy()


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    if not isinstance(expected, pa.Table):
        expected = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in expected], schema
        )
    actual_sorted, expected_sorted = (
        _sort_rows(table.cast(schema)) for table in (actual, expected)
    )
    min_rows = min(actual_sorted.num_rows, expected_sorted.num_rows)
    row_matches = np.all(
        [
            _values_match(
                actual_sorted[name][:min_rows], expected_sorted[name][:min_rows]
            )
            for name in schema.names
        ],
        axis=0,
    )
    first_mismatch = min_rows if row_matches.all() else int(row_matches.argmin())
    assert (
        actual_sorted.slice(first_mismatch, 1).to_pylist()
        == expected_sorted.slice(first_mismatch, 1).to_pylist()
    ), (
        f"row {first_mismatch} of {actual_sorted.num_rows} found and {expected_sorted.num_rows} wanted: "
        f"{actual_sorted.slice(first_mismatch, 1).to_pylist()} is not {expected_sorted.slice(first_mismatch, 1).to_pylist()}"
    )


def assert_matches_reference(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the result has the same columns, types and rows as the reference SQL query."""
    actual = result_df.toArrow()
    expected = run_reference_query(query_name, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(actual, expected)

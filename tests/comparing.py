"""Helpers for running SQL in DuckDB and comparing tables regardless of row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytally.schemas import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the standard tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    columns = {}
    for name, column in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        elif pa.types.is_list(column.type):
            column = pa.array(map(repr, column.to_pylist()), pa.string())
        columns[name] = column
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Floating-point values are compared with a tolerance."""
    actual_table, expected_table = (
        _normalize_for_comparison(
            data.toArrow() if isinstance(data, DataFrame) else data
        )
        for data in (actual, expected)
    )
    assert (
        actual_table.schema == expected_table.schema
    ), f"got\n{actual_table.schema}\nwanted\n{expected_table.schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"got {actual_table.num_rows} rows, wanted {expected_table.num_rows}"
    for name in actual_table.column_names:
        left, right = actual_table[name], expected_table[name]
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-8, err_msg=name
            )
            left, right = left.is_null(), right.is_null()
        if not left.equals(right):
            mismatch_index = next(i for i in range(len(left)) if left[i] != right[i])
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()[0]
                for table in (actual_table, expected_table)
            )
            raise AssertionError(f"{name}: got {actual_row}, wanted {expected_row}")

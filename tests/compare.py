"""Compare a job's result with DuckDB SQL over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Summation order affects the last digits of a float, which can also change single-precision rounding.
RELATIVE_TOLERANCE = {pa.float64(): 1e-8, pa.float32(): 2e-7}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` and the query result have the same column names, types and rows, in any row order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        actual_column = actual[name]
        expected_column = expected[name]
        if actual_column.type in RELATIVE_TOLERANCE:
            assert actual_column.is_null().equals(
                expected_column.is_null()
            ), f"nulls differ in {name}"
            tolerance = RELATIVE_TOLERANCE[actual_column.type]
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=tolerance, atol=1e-10, err_msg=name
            )
        else:
            assert actual_column.cast(expected_column.type).equals(
                expected_column
            ), f"values differ in {name}"


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])

"""Helpers for comparing results against DuckDB output and expected rows."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_ERROR, ABSOLUTE_ERROR = 1e-9, 1e-12


def run_sql(statement: str, data_dir) -> pa.Table:
    """Run DuckDB SQL against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(statement).to_arrow_table()


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with nulls first."""
    if columns:
        result = result.select(list(columns))
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float columns first, so rounding errors do not change the order."""

    def sort_key(row: tuple):
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [repr(value) for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match, ignoring order. Floats are compared with a tolerance, and NaN equals NaN."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB result."""
    actual, expected = df.toArrow(), run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)

    is_float = {field.name: pa.types.is_floating(field.type) for field in actual.schema}
    sort_keys = [(name, "ascending") for name in sorted(is_float, key=is_float.get)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        is_float, actual.columns, expected.columns
    ):
        if is_float[name]:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, RELATIVE_ERROR, ABSOLUTE_ERROR, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return np.isclose(a, b, RELATIVE_ERROR, ABSOLUTE_ERROR, equal_nan=True)
    return a == b

"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same Parquet tables."""

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


@cache
def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement).arrow())


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(statement, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert [_type_name(field.type) for field in actual.schema] == [
        _type_name(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_columns = [
        field.name for field in scalar_fields if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_columns])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _type_name(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"list of {arrow_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    actual, expected = actual.drop_null(), expected.drop_null()
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name} has other lengths"
        _assert_same_values(actual.flatten(), expected.flatten(), name)
        return
    values = [column.to_numpy(zero_copy_only=False) for column in (actual, expected)]
    if pa.types.is_float64(actual.type):
        np.testing.assert_allclose(*values, rtol=1e-10, atol=1e-12, err_msg=name)
    else:
        np.testing.assert_array_equal(*values, err_msg=name)

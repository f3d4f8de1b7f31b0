"""Compare a DataFrame with a DuckDB query result on column names, types and rows, ignoring row order."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process database with a view for each Parquet file in `data_dir`."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(sql))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    actual_table = _normalize_table(
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    )
    expected_table = _normalize_table(expected)
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for column in expected_table.column_names:
        if actual_table[column].equals(expected_table[column]):
            continue
        for i, (actual_value, expected_value) in enumerate(
            zip(
                actual_table[column].to_pylist(),
                expected_table[column].to_pylist(),
                strict=True,
            )
        ):
            if actual_value != (
                pytest.approx(expected_value, rel=1e-9)
                if isinstance(expected_value, float)
                else expected_value
            ):
                pytest.fail(
                    f"{column}: {actual_table.slice(i, 1).to_pylist()} != {expected_table.slice(i, 1).to_pylist()}"
                )


def _normalize_table(table: pa.Table) -> pa.Table:
    normalized_fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    sort_fields = sorted(
        normalized_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(normalized_fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )

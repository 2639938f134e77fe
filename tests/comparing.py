"""Compare Spark and DuckDB results as multisets of rows, treating null and NaN as distinct."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``tables_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(tables_dir).glob("*.parquet"):
        pattern = f"{path}/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(pattern).to_view(path.stem)
    return connection


def run_sql(tables_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``tables_dir`` and any extra Arrow tables."""
    with connect_duckdb(tables_dir) as connection:
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def run_scalar_sql(tables_dir: str, sql: str, **extra_tables: pa.Table):
    """Run a DuckDB query and return its scalar result."""
    return run_sql(tables_dir, sql, **extra_tables)[0][0].as_py()


def collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect a DataFrame to Arrow with naive UTC timestamps, matching the stored tables."""
    table = df.toArrow()
    naive_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples with naive UTC timestamps."""
    table = _sort_table(collect_as_arrow(df))
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for column in actual.schema.names:
        if pa.types.is_floating(actual[column].type):
            assert (
                actual[column].is_null().equals(expected[column].is_null())
            ), f"nulls of {column}"
            np.testing.assert_allclose(
                actual[column].to_numpy(),
                expected[column].to_numpy(),
                1e-9,
                1e-9,
                err_msg=column,
            )
        else:
            assert actual[column].equals(expected[column]), _describe_first_mismatch(
                actual, expected, column
            )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.take(
        pc.sort_indices(table, [(field.name, "ascending") for field in sort_fields])
    )


def _describe_first_mismatch(actual: pa.Table, expected: pa.Table, column: str) -> str:
    pairs = zip(actual[column].to_pylist(), expected[column].to_pylist())
    index = next(index for index, (left, right) in enumerate(pairs) if left != right)
    return f"{actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"

"""Compare Spark results against DuckDB reference queries."""

import math

import duckdb
import pandas as pd
import pyarrow as pa

from logwake.plans.terms import COMMON_CTES
from logwake.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_reference_query(data_dir: str, query: str) -> pd.DataFrame:
    """Run a query in DuckDB with the plans' common CTEs prepended."""
    with connect(data_dir) as connection:
        return as_pandas(connection.sql(f"{COMMON_CTES} {query}").to_arrow_table())


def as_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert a Spark or DuckDB result to pandas, with timezone-naive UTC timestamps."""
    return _normalize_schema(table).to_pandas()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual = _normalize_schema(actual)
    expected = _normalize_schema(expected)
    assert (
        actual.schema == expected.schema
    ), f"\n{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _normalize_schema(table: pa.Table) -> pa.Table:
    """Strip time zones, nullability and metadata, which differ between Spark and DuckDB."""
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return pa.table(
        [column.cast(dtype) for column, dtype in zip(table.columns, dtypes)],
        table.column_names,
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = (
        column.cast(pa.string()) if pa.types.is_temporal(column.type) else column
        for column in sorted_table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _values_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right

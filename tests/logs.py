"""Helpers for building test log lines and tables. All IPs, accounts and lines are synthetic."""

import datetime
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from logwake.operators.parsing import parse_requests
from logwake.sources.tables import SCHEMAS

# Tests express timestamps as offsets in seconds from this base time (midnight UTC).
BASE_TIME = datetime.datetime(2025, 10, 27, tzinfo=datetime.UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime.datetime:
    """Return the timestamp ``seconds`` after ``BASE_TIME``."""
    return BASE_TIME + datetime.timedelta(seconds=seconds)


def line(
    second: int = 0,
    code: int = 200,
    ip: str = "10.0.0.1",
    url: str = "/",
    method: str = "GET",
    user: str = "-",
    size: int | str = 10,
    offset_minutes: int = 0,
) -> str:
    """Build a valid access log line in Common Log Format."""
    tz = datetime.timezone(datetime.timedelta(minutes=offset_minutes))
    timestamp = at(second).astimezone(tz).strftime("%d/%b/%Y:%H:%M:%S %z")
    return f'{ip} - {user} [{timestamp}] "{method} {url} HTTP/1.1" {code:03d} {size}'


def make_arrow_table(rows: Iterable[Sequence], schema_ddl: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema string."""
    fields = [column.split() for column in schema_ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Build a DataFrame from rows and a Spark DDL schema string."""
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl))


def make_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of raw log lines with sequential line IDs."""
    return make_df(spark, enumerate(lines), "line_id bigint, value string")


def make_requests_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    """Parse log lines into a requests DataFrame, dropping invalid lines."""
    return parse_requests(make_lines_df(spark, lines))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as seconds since ``BASE_TIME``."""

    def normalize_value(value: object) -> object:
        is_timestamp = isinstance(value, datetime.datetime)
        return int((value - BASE_TIME).total_seconds()) if is_timestamp else value

    rows = zip(
        *(map(normalize_value, column.to_pylist()) for column in df.toArrow().columns)
    )
    return sort_rows(rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_log(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a log file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{log_line}\n" for log_line in lines), encoding="utf-8")
    return str(path)


def write_tables(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    for table_name, schema_ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(table_name, ()), schema_ddl),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def list_data_files(folder: str | Path) -> set[Path]:
    """Recursively list the Parquet files in ``folder``. Each write produces new file names."""
    return set(Path(folder).rglob("*.parquet"))

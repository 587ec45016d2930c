"""Schemas and readers for the Parquet input tables at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from logwake.sources.text import file_stream_options

SCHEMAS = {
    "access_log": "line_id bigint, log_file string, server string, shipped_on date, value string",
    "log_feed": "msg_id bigint, batch_no int, received_at timestamp, server string, value string",
    "stored_errors": "start_time timestamp, end_time timestamp, code string, count bigint",
    "code_labels": "code bigint, description string",
    "networks": "network_id bigint, cidr string, owner_name string",
    "releases": "release_id bigint, server string, released_at timestamp, build string",
    "ip_verdicts": "verdict_id bigint, ip string, is_bot boolean, reviewed_on date",
}

# Raw lines are small on disk but costly to parse, so use small row groups for more parallelism.
RAW_LINE_OPTIONS = {"parquet.block.size": str(4 << 20)}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job over the footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_deliveries(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files with the ``log_feed`` schema from a folder."""
    reader = spark.readStream.schema(SCHEMAS["log_feed"])
    return reader.load(path, format="parquet", **file_stream_options(files_per_batch))

"""Read raw log lines from files or a TCP feed into a ``value`` column."""

import re
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
)

from logwake.functions.times import utc_date
from logwake.storage import Folder

SOCKET_SCHEME = "tcp"

# The default pattern extracts web07 from both web07-2025-10-20.log and web07/access.log.
SERVER_PATTERN = r"^([^/]*(?=/)|[^-.]*)"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed text from a file, folder or glob on any Hadoop file system."""
    return spark.read.text(path, recursiveFileLookup=True)


def read_log_files(
    spark: SparkSession, path: str, server_pattern: str = SERVER_PATTERN
) -> DataFrame:
    """Read log lines and their source file metadata into the ``access_log`` schema.

    ``log_file`` is the path relative to the source, and ``server`` is the first capture group of
    ``server_pattern`` in that path. ``shipped_on`` is the file's modification date. Spark reads a
    file's splits in order, so ``line_id`` increases monotonically within each file.
    """
    return read_lines(spark, path).select(
        monotonically_increasing_id().alias("line_id"),
        *_source_file_columns(spark, path, server_pattern),
        utc_date("_metadata.file_modification_time").alias("shipped_on"),
        "value",
    )


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Export lines as plain log files in a new folder. Nulls are written as empty lines."""
    lines_df.select("value").write.text(path)


def file_stream_options(files_per_batch: int | None = None) -> dict[str, str]:
    """Return the options for streaming files recursively from a folder.

    By default Spark ignores files over a week older than the newest one. Log shipping often
    preserves modification times, so ``maxFileAge`` is raised to include late-arriving files.
    """
    rate_limit = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": str(files_per_batch)}
    )
    return {"recursiveFileLookup": "true", "maxFileAge": "36500d", **rate_limit}


def stream_files(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    server_pattern: str = SERVER_PATTERN,
) -> DataFrame:
    """Stream lines from the files under a folder, adding ``log_file`` and ``server`` columns."""
    lines_df = spark.readStream.load(
        path, format="text", **file_stream_options(files_per_batch)
    )
    return lines_df.select(*_source_file_columns(spark, path, server_pattern), "value")


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket.

    The socket source uses a single connection and cannot replay data after a failure. For high
    throughput or fault tolerance, ship files and use :func:`stream_files`.
    """
    return spark.readStream.load(format="socket", host=host, port=port)


def is_socket_address(source: str) -> bool:
    """Return whether ``source`` is a TCP address rather than a folder path."""
    return source.startswith(f"{SOCKET_SCHEME}://")


def stream_lines(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from a socket if ``source`` is ``tcp://host:port``, otherwise from a folder."""
    if not is_socket_address(source):
        return stream_files(spark, source, files_per_batch)
    address = urlsplit(source)
    if not address.hostname or not address.port:
        raise ValueError(f"Expected {SOCKET_SCHEME}://host:port, got {source!r}.")
    return stream_socket(spark, address.hostname, address.port)


def _source_file_columns(
    spark: SparkSession, source: str, server_pattern: str
) -> tuple[Column, Column]:
    """Build ``log_file`` (relative to the last folder before any wildcard) and ``server``."""
    base_path = re.sub(r"[^/]*[*?\[{].*", "", source) or "."
    prefix_pattern = (
        rf"^[^:]*:(?://[^/]*)?(?:/[^/]+){{{Folder(spark, base_path).depth()}}}/"
    )
    encoded_path = regexp_replace("_metadata.file_path", prefix_pattern, "")
    log_file = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return log_file.alias("log_file"), regexp_extract(
        log_file, server_pattern, 1
    ).alias("server")

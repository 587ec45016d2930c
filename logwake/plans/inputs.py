"""Input helpers shared across plans."""

from pyspark.sql import DataFrame, SparkSession

from logwake.operators.parsing import parse_requests
from logwake.sources.tables import read_table
from logwake.sources.text import write_lines
from logwake.storage import new_shared_path


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of all log files."""
    return read_table(spark, data_dir, "access_log")


def read_log_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all log lines and parse the valid ones into request records."""
    return parse_requests(read_log_lines(spark, data_dir))


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every message delivery in the recorded feed."""
    return read_table(spark, data_dir, "log_feed")


def export_text_files(lines_df: DataFrame) -> str:
    """Export lines as plain text for jobs that read raw files, and return the output directory."""
    output_dir = new_shared_path(lines_df.sparkSession, "log-files")
    write_lines(lines_df, output_dir)
    return output_dir


def export_log_as_text(spark: SparkSession, data_dir: str) -> str:
    """Export all log lines as plain text and return the output directory."""
    return export_text_files(read_log_lines(spark, data_dir))

"""Line-level plans that expose each stage of the strict and loose parsers as a separate table."""

from pyspark.sql import DataFrame, SparkSession

from logwake.functions import grammar
from logwake.operators import parsing
from logwake.plans.inputs import export_log_as_text, read_log_lines, read_log_requests
from logwake.plans.terms import COMMON_CTES, epoch_to_timestamp_sql
from logwake.sources import pacing
from logwake.sources.text import read_lines


def scan_log_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines from text files as the batch jobs do; null lines become empty strings."""
    return read_lines(spark, export_log_as_text(spark, data_dir))


SCAN_LOG_TEXT_SQL = "SELECT coalesce(value, '') AS value FROM access_log"


def valid_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that match the Common Log Format."""
    return parsing.filter_valid_lines(read_log_lines(spark, data_dir)).select(
        "line_id", "value"
    )


VALID_LOG_LINES_SQL = f"{COMMON_CTES} SELECT line_id, value FROM requests"


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into typed request records."""
    return parsing.parse_requests(
        read_log_lines(spark, data_dir).select("line_id", "value")
    )


PARSE_ACCESS_LOG_SQL = f"""{COMMON_CTES}
SELECT line_id, ip, logname, "user", "timestamp", method, url, protocol, code, size, event_time
FROM requests"""


def project_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the batch reports' two grouping keys; column pruning skips the other parsed fields."""
    return read_log_requests(spark, data_dir).select("line_id", "ip", "code")


PROJECT_KEYS_SQL = f"{COMMON_CTES} SELECT line_id, ip, code FROM requests"


def cast_code_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's numeric status code and size; missing or overflowing sizes are null."""
    return read_log_requests(spark, data_dir).select("line_id", "code", "size")


CAST_CODE_SIZE_SQL = f"{COMMON_CTES} SELECT line_id, code, size FROM requests"


def parse_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's raw timestamp string and parsed event time."""
    return read_log_requests(spark, data_dir).select(
        "line_id", "timestamp", "event_time"
    )


PARSE_LOG_TIME_SQL = (
    f'{COMMON_CTES} SELECT line_id, "timestamp", event_time FROM requests'
)


def regex_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw timestamp and status strings that the loose parser captures from each line."""
    return read_log_lines(spark, data_dir).select(
        "line_id",
        grammar.status_event_time_text().alias("time_text"),
        grammar.status_event_code().alias("code"),
    )


REGEX_CAPTURE_SQL = f"{COMMON_CTES} SELECT line_id, time_text, code FROM events"


def extract_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timestamp and status code from each line using the error monitor's parser."""
    return parsing.parse_status_events(
        read_log_lines(spark, data_dir).select("line_id", "value")
    )


EXTRACT_STATUS_EVENTS_SQL = f"""{COMMON_CTES}
SELECT line_id, {epoch_to_timestamp_sql("sec")} AS "timestamp", code FROM events"""


def error_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events counted by the error monitor: status 404 or 500 with a valid timestamp."""
    return parsing.parse_error_events(
        read_log_lines(spark, data_dir).select("line_id", "value")
    )


ERROR_EVENTS_SQL = f"""{COMMON_CTES}
SELECT line_id, {epoch_to_timestamp_sql("sec")} AS "timestamp", code FROM errors"""


def second_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's seconds since midnight in the originating server's local time."""
    seconds_since_midnight = grammar.second_of_day().alias("second_of_day")
    return read_log_lines(spark, data_dir).select("line_id", seconds_since_midnight)


SECOND_OF_DAY_SQL = r"""
SELECT line_id, TRY_CAST(t.h AS INT) * 3600 + TRY_CAST(t.m AS INT) * 60 + TRY_CAST(t.s AS INT)
    AS second_of_day
FROM (
    SELECT line_id, regexp_extract(
        value, '\[\d{2}/[A-Za-z]{3}/\d{4}:(\d{2}):(\d{2}):(\d{2}) [+-]\d{4}\]', ['h', 'm', 's']
    ) AS t
    FROM access_log)"""


def paced_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the log files into a recorded feed with simulated real-time arrival timestamps."""
    return pacing.simulate_realtime_feed(read_log_lines(spark, data_dir))


PACED_FEED_SQL = f"""{COMMON_CTES}
SELECT line_id AS msg_id, floor(sent / 900)::INT AS batch_no, {epoch_to_timestamp_sql("sent")} AS received_at,
    server, value
FROM (
    SELECT *, coalesce(
        max(due) OVER (PARTITION BY log_file ORDER BY line_id),
        arg_min(due, line_id) FILTER (due IS NOT NULL) OVER (PARTITION BY log_file),
        epoch(shipped_on)::BIGINT) AS sent
    FROM (SELECT *, if(sec < epoch(shipped_on) + 86400, sec, NULL) AS due FROM events))"""

"""Data quality checks for the log files and the feed."""

from pyspark.sql import DataFrame, SparkSession

from logwake.analyses import feed, quality
from logwake.jobs import quarantine
from logwake.plans.inputs import read_feed_lines, read_log_lines, read_log_requests
from logwake.plans.terms import REQUEST_PATTERN, COMMON_CTES, epoch_to_timestamp_sql
from logwake.storage import new_shared_path


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that are not valid timestamped requests and return them with the reason."""
    lines_df = read_log_lines(spark, data_dir)
    output_path = new_shared_path(spark, "validation")
    return quarantine.quarantine_lines(lines_df, output_path).quarantined


QUARANTINE_LINES_SQL = rf"""{COMMON_CTES}
SELECT line_id, log_file,
    CASE WHEN regexp_full_match(coalesce(value, ''), '[ \t]*') THEN 'empty'
        WHEN regexp_full_match(value, '{REQUEST_PATTERN}') THEN 'bad_time'
        WHEN regexp_full_match(value, '{REQUEST_PATTERN} .*') THEN 'trailing_text'
        WHEN code <> '' THEN 'bad_fields'
        ELSE 'unreadable' END AS reason,
    value
FROM events ANTI JOIN timed USING (line_id)"""


def rejected_line_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rejected lines by delimiter pattern to identify unsupported log formats."""
    return quality.group_rejected_lines_by_shape(read_log_lines(spark, data_dir))


REJECTED_LINE_SHAPES_SQL = rf"""
SELECT reason, regexp_replace(rejected.value, '[^ \t"\[\]]+', 'x', 'g') AS shape, count(*) AS lines,
    count(DISTINCT server) AS servers, min(shipped_on) AS first_shipped_on,
    min(rejected.value) AS example
FROM ({QUARANTINE_LINES_SQL}) AS rejected JOIN access_log USING (line_id) GROUP BY ALL"""


def grammar_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the strict and loose parsers by status to reconcile batch and streaming counts."""
    return quality.compare_parser_counts(read_log_lines(spark, data_dir))


GRAMMAR_DISAGREEMENT_SQL = f"""{COMMON_CTES},
strictly AS (SELECT line_id, digits AS code, 1 AS is_strict FROM requests),
loosely AS (SELECT line_id, code, 1 AS is_loose FROM events WHERE sec IS NOT NULL)
SELECT code, count(is_strict) AS strict_count, count(is_loose) AS loose_count,
    count(is_strict + is_loose) AS agreed
FROM strictly FULL JOIN loosely USING (line_id, code) GROUP BY code"""


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each log file for invalid timestamps and malformed, duplicate or out-of-order lines."""
    return quality.audit_log_files(read_log_lines(spark, data_dir))


LOG_FILE_AUDIT_SQL = f"""{COMMON_CTES},
ordered AS (
    SELECT line_id, sec < lag(sec) OVER (PARTITION BY log_file ORDER BY line_id) AS back FROM timed)
SELECT a.log_file, count(*) AS lines, count(ip) AS requests, count(ip) - count(sec) AS untimed,
    count(a.value) - count(DISTINCT a.value) AS repeats,
    min(event_time) AS first_time, max(event_time) AS last_time,
    count(*) FILTER (back) AS steps_back
FROM access_log AS a LEFT JOIN requests USING (line_id) LEFT JOIN ordered USING (line_id)
GROUP BY a.log_file"""


def server_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 15 minutes in each server's log."""
    return quality.server_silences(read_log_requests(spark, data_dir))


SERVER_SILENCES_SQL = f"""{COMMON_CTES},
pauses AS (
    SELECT server, sec AS since, lead(sec) OVER (PARTITION BY server ORDER BY sec) AS until
    FROM timed QUALIFY until - since > 900)
SELECT p.server, {epoch_to_timestamp_sql("since")} AS last_seen, {epoch_to_timestamp_sql("until")} AS next_seen,
    until - since AS silent_seconds, count(t.sec) AS requests_elsewhere
FROM pauses AS p LEFT JOIN timed AS t ON t.sec > since AND t.sec < until GROUP BY ALL"""


def feed_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's ingestion lag per server."""
    return feed.profile_feed_lag(read_feed_lines(spark, data_dir))


FEED_LAG_PROFILE_SQL = f"""{COMMON_CTES},
lags AS (
    SELECT server, floor(epoch(received_at))::BIGINT - sec AS lag
    FROM feed_events WHERE sec IS NOT NULL)
SELECT server, count(*) AS lines, min(lag) AS min_lag,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag,
    max(lag) AS max_lag, count(*) FILTER (lag > 60) AS over_minute
FROM lags GROUP BY server"""


def lateness_allowance_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worst-case number of late error events dropped per candidate watermark delay."""
    return feed.lateness_allowance_loss(read_feed_lines(spark, data_dir))


LATENESS_ALLOWANCE_LOSS_SQL = f"""{COMMON_CTES},
overdue AS (
    SELECT win, code, max(sec) OVER (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - (win + 10) AS seconds
    FROM feed_errors)
SELECT allowance_seconds, count(code) AS events,
    count(*) FILTER (seconds >= allowance_seconds) AS lost,
    count(DISTINCT (win, code)) FILTER (seconds >= allowance_seconds) AS windows_hit
FROM unnest([0, 10, 60, 300, 900, 3600]) AS choices(allowance_seconds) LEFT JOIN overdue ON true
GROUP BY allowance_seconds"""

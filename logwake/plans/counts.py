"""Intermediate stages between parsed lines and final reports, exposed as standalone plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from logwake.analyses import clients, status, windows
from logwake.functions.measures import is_error, rounded_share
from logwake.operators.parsing import (
    parse_error_events,
    parse_timestamped_status_events,
)
from logwake.plans.inputs import read_log_lines, read_log_requests
from logwake.plans.terms import (
    IS_ERROR,
    STATUS_LABEL,
    STATUS_LABEL_OR_DEFAULT,
    COMMON_CTES,
    rounded_ratio_sql,
)
from logwake.sources.tables import read_table


def total_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid log lines."""
    return status.total_requests(read_log_requests(spark, data_dir))


TOTAL_REQUESTS_SQL = f"{COMMON_CTES} SELECT count(*) AS requests FROM requests"


def count_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per status code."""
    return status.count_by_status(read_log_requests(spark, data_dir))


COUNT_BY_STATUS_SQL = (
    f"{COMMON_CTES} SELECT code, count(*) AS count FROM requests GROUP BY code"
)


def typed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status counts with a non-nullable schema."""
    return status.as_non_nullable_counts(count_by_status(spark, data_dir))


TYPED_COUNTS_SQL = COUNT_BY_STATUS_SQL


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status counts with each code's share of all requests."""
    return status.with_share(count_by_status(spark, data_dir))


STATUS_SHARE_SQL = f"""
SELECT *, {rounded_ratio_sql("count", "sum(count) OVER ()")} AS frequence FROM ({COUNT_BY_STATUS_SQL})"""


def status_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join status counts to the standard labels, leaving the label null for unmatched codes."""
    return status.with_label(
        count_by_status(spark, data_dir), status.create_label_table(spark)
    )


STATUS_LABEL_JOIN_SQL = (
    f"SELECT *, {STATUS_LABEL} AS description FROM ({COUNT_BY_STATUS_SQL})"
)


def status_default_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status counts with the standard label, falling back to the default label."""
    return status.with_default_label(status_label_join(spark, data_dir))


STATUS_DEFAULT_LABEL_SQL = f"""
SELECT *, {STATUS_LABEL_OR_DEFAULT} AS description FROM ({COUNT_BY_STATUS_SQL})"""


def status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each logged status code with its standard and custom labels, to find missing labels."""
    standard_labels_df = status_label_join(spark, data_dir).withColumnRenamed(
        "description", "standard_label"
    )
    all_labels_df = status.with_label(
        standard_labels_df, read_table(spark, data_dir, "code_labels")
    )
    return all_labels_df.withColumnRenamed("description", "own_label")


STATUS_LABELS_SQL = f"""
SELECT seen.code, count, seen.description AS standard_label, code_labels.description AS own_label
FROM ({STATUS_LABEL_JOIN_SQL}) AS seen LEFT JOIN code_labels USING (code)"""


def status_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status counts numbered and sorted in report order."""
    return status.with_row_number(count_by_status(spark, data_dir)).orderBy("position")


STATUS_SORTED_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY count DESC, code))::INT AS position
FROM ({COUNT_BY_STATUS_SQL})"""


def rounded_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's error rate, rounded to four decimals as in the status report."""
    request_count = count("*")
    error_count = count_if(is_error())
    return (
        read_log_requests(spark, data_dir)
        .groupBy("server")
        .agg(
            request_count.alias("requests"),
            error_count.alias("errors"),
            rounded_share(error_count, request_count).alias("error_share"),
        )
    )


ROUNDED_RATIO_SQL = f"""{COMMON_CTES}
SELECT *, {rounded_ratio_sql("errors", "requests")} AS error_share
FROM (
    SELECT server, count(*) AS requests, count(*) FILTER ({IS_ERROR}) AS errors
    FROM requests GROUP BY server)"""


def count_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per IP."""
    return clients.count_by_ip(read_log_requests(spark, data_dir))


COUNT_BY_IP_SQL = (
    f"{COMMON_CTES} SELECT ip, count(*) AS count FROM requests GROUP BY ip"
)


def top_k_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten IPs by request count directly from the table, without writing output."""
    return clients.get_top_ips(read_log_requests(spark, data_dir))


TOP_K_COUNTS_SQL = f"{COUNT_BY_IP_SQL} ORDER BY count DESC, ip LIMIT 10"


def count_by_window_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events for every status in the monitor's ten-second windows over the full history."""
    return windows.count_per_window(
        parse_timestamped_status_events(read_log_lines(spark, data_dir))
    )


COUNT_BY_WINDOW_STATUS_SQL = f"""{COMMON_CTES}
SELECT start_time, end_time, code, count(*) AS count
FROM events WHERE sec IS NOT NULL GROUP BY ALL"""


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per window over the full history, using the monitor's output schema."""
    return windows.count_per_window(parse_error_events(read_log_lines(spark, data_dir)))


WINDOW_BOUNDS_SQL = f"{COMMON_CTES} SELECT * EXCLUDE (win) FROM error_counts"


def error_windows_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windowed error counts for the full history, numbered in the monitor's output order."""
    return windows.with_position(window_bounds(spark, data_dir))


ERROR_WINDOWS_SORTED_SQL = f"""
SELECT *, row_number() OVER (ORDER BY start_time, code) AS position FROM ({WINDOW_BOUNDS_SQL})"""

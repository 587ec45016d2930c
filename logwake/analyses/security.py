"""Abuse detection: rate limit violations, brute-force sign-ins and path scanning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from logwake.analyses.site import SIGN_IN_PATH, matches_endpoint
from logwake.functions.measures import argmax, sum_if
from logwake.functions.times import HOUR, MINUTE, period_start
from logwake.functions.urls import extract_path
from logwake.operators.ordered import with_running_aggregates, with_trailing_sums
from logwake.operators.parsing import filter_timestamped_requests
from logwake.operators.sessions import sessionize
from logwake.storage import materialize


def detect_rate_limit_violations(
    requests: DataFrame, limit: int = 30, window_seconds: int = MINUTE
) -> DataFrame:
    """Find IPs that sent more than ``limit`` requests in a sliding window of ``window_seconds``."""
    counts_per_second = (
        filter_timestamped_requests(requests).groupBy("ip", "event_time").count()
    )
    trailing_counts = with_trailing_sums(
        counts_per_second, ["ip"], "event_time", load=("count", window_seconds - 1)
    )
    return (
        trailing_counts.where(col("load") > limit)
        .groupBy("ip")
        .agg(
            F.sum("count").alias("over_limit"),
            F.min("event_time").alias("first_time"),
            F.max("load").alias("peak_load"),
            argmax("event_time", "load").alias("peak_time"),
        )
    )


def detect_signin_attacks(
    requests: DataFrame, min_refusals: int = 5, gap_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Detect bursts of failed sign-ins per IP and flag those that ended in a successful sign-in.

    A running count of prior successes splits each IP's attempts into failure streaks (``spell``)
    that end with at most one success. Each streak is then sessionized, and ``broke_in`` is true
    for the session that contains the success.
    """
    is_success = col("code") == 200
    is_failure = col("code") == 401
    order_columns = ["event_time", "line_id"]
    attempts = filter_timestamped_requests(
        requests.where(
            matches_endpoint("POST", SIGN_IN_PATH) & (is_success | is_failure)
        )
    )
    attempts = materialize(attempts.select("ip", *order_columns, "code"))
    with_success_count = with_running_aggregates(
        attempts, ["ip"], order_columns, sums={"successes": is_success.cast("int")}
    )
    sessions = sessionize(
        with_success_count.withColumn(
            "spell", col("successes") - is_success.cast("int")
        ),
        ["ip", "spell"],
        gap_seconds,
        {
            "first": (F.min, struct(*order_columns)),
            "last_refusal": (F.max, when(is_failure, col("event_time"))),
            "refusals": (F.sum, is_failure.cast("int")),
            "broke_in": (F.max, is_success),
        },
    )
    return sessions.where(col("refusals") >= min_refusals).select(
        "ip",
        col("first.line_id").alias("first_line_id"),
        "start_time",
        col("last_refusal").alias("end_time"),
        "refusals",
        "broke_in",
    )


def detect_path_scanners(requests: DataFrame, min_paths: int = 10) -> DataFrame:
    """Find IPs and hours with a 403/404 rate of at least 50% across ``min_paths`` or more paths."""
    probed_path = when(col("code").isin(403, 404), extract_path("url")).alias("path")
    hour = period_start("event_time", HOUR).alias("start_time")
    hourly_stats = (
        filter_timestamped_requests(requests)
        .groupBy("ip", hour, probed_path)
        .count()
        .groupBy("ip", "start_time")
        .agg(
            F.sum("count").alias("requests"),
            sum_if(isnotnull("path"), "count").alias("probes"),
            count("path").alias("paths"),
            argmax("path", "count").alias("top_path"),
        )
    )
    return hourly_stats.where(
        (col("paths") >= min_paths) & (col("probes") * 2 >= col("requests"))
    )

"""Failure rates of software builds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    zeroifnull,
)

from logwake.functions.measures import is_server_error, sum_or_zero
from logwake.operators.joins import MAX_BROADCAST_BYTES, estimate_total_bytes
from logwake.operators.ordered import as_of_join
from logwake.operators.parsing import filter_timestamped_requests

# Up to this many releases per server, a broadcast range join is cheaper than a shuffle.
MAX_BROADCAST_RELEASES = 100


def count_errors_by_release(
    requests: DataFrame,
    releases: DataFrame,
    max_broadcast: int = MAX_BROADCAST_RELEASES,
) -> DataFrame:
    """Count requests and failures by the ``build`` the server was running at request time.

    A small release history is broadcast to avoid shuffling the log. For a larger one, the log is
    pre-aggregated per server and second, then matched with an as-of join.
    """
    traffic = filter_timestamped_requests(requests).select(
        "server",
        "event_time",
        lit(1).alias("requests"),
        is_server_error().cast("int").alias("failures"),
    )
    sums = [F.sum(name).alias(name) for name in ("requests", "failures")]
    history = (
        releases.where(isnotnull("released_at"))
        .groupBy("server", col("released_at").alias("event_time"))
        .agg(max_by("build", "release_id").alias("build"))
    )
    if _can_broadcast(releases, max_broadcast):
        traffic_with_build = _join_to_intervals(traffic, history)
    else:
        traffic_per_second = traffic.groupBy("server", "event_time").agg(*sums)
        traffic_with_build = as_of_join(
            traffic_per_second, history, ["server"], "event_time"
        )
    return traffic_with_build.groupBy("build").agg(
        *sums,
        (F.sum("failures") / F.sum("requests")).alias("failure_rate"),
        count_distinct("server").alias("servers"),
    )


def _can_broadcast(releases: DataFrame, max_per_server: int) -> bool:
    """Return whether ``releases`` is within the broadcast size limit and per-server row limit."""
    server_stats = releases.groupBy("server").agg(
        count("*").alias("reports"), estimate_total_bytes(releases).alias("bytes")
    )
    largest_count, total_bytes = server_stats.agg(
        zeroifnull(F.max("reports")), sum_or_zero("bytes")
    ).first()
    return largest_count <= max_per_server and total_bytes <= MAX_BROADCAST_BYTES


def _join_to_intervals(traffic: DataFrame, history: DataFrame) -> DataFrame:
    event_time = col("event_time")
    intervals = history.select(
        col("server").alias("host"),
        event_time.alias("since"),
        lead(event_time)
        .over(Window.partitionBy("server").orderBy(event_time))
        .alias("until"),
        "build",
    )
    in_interval = (event_time >= col("since")) & (
        isnull("until") | (event_time < col("until"))
    )
    same_server = col("server") == col("host")
    return traffic.join(broadcast(intervals), same_server & in_interval, "left")

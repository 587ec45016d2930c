"""Ingestion lag in the live feed and the resulting late-event loss in the error monitor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from logwake.analyses.windows import WINDOW_SECONDS
from logwake.functions.measures import sum_if, sum_or_zero
from logwake.functions.times import (
    MINUTE,
    period_index,
    period_start,
    seconds_between,
    add_seconds,
)
from logwake.operators.ordered import with_running_aggregates
from logwake.operators.parsing import (
    parse_error_events,
    parse_timestamped_status_events,
)
from logwake.operators.ranking import exact_percentiles

# Candidate watermark delays (allowed lateness) to compare.
WATERMARK_DELAYS_SECONDS = (0, 10, 60, 300, 900, 3600)


def profile_feed_lag(feed: DataFrame) -> DataFrame:
    """Summarize the lag in seconds between event time and arrival time for each server."""
    lag = seconds_between("timestamp", "received_at").alias("lag")
    profile = exact_percentiles(
        parse_timestamped_status_events(feed).select("server", lag),
        ["server"],
        "lag",
        {"min_lag": 0, "median_lag": 50, "p99_lag": 99, "max_lag": 100},
        [
            F.sum("count").alias("lines"),
            sum_if(col("lag") > MINUTE, "count").alias("over_minute"),
        ],
    )
    return profile.select(
        "server", "lines", "min_lag", "median_lag", "p99_lag", "max_lag", "over_minute"
    )


def lateness_allowance_loss(
    feed: DataFrame,
    watermark_delays: Sequence[int] = WATERMARK_DELAYS_SECONDS,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Count the error events each delay would drop if the watermark advanced immediately.

    An event is dropped when its window ends at or before the watermark: the maximum event time
    seen so far (``front``) minus the delay. Events that arrive together are ordered by event time,
    so none of them can advance the watermark past another's window.
    """
    arrivals = with_running_aggregates(
        parse_error_events(feed).groupBy("received_at", "timestamp", "code").count(),
        [],
        ["received_at", "timestamp"],
        period_index("received_at", MINUTE),
        maxima={"front": col("timestamp")},
    )
    window_end = add_seconds(period_start("timestamp", window_seconds), window_seconds)
    lateness = seconds_between(window_end, "front")
    loss_cols = {delay: f"lost_{index}" for index, delay in enumerate(watermark_delays)}
    windows = arrivals.groupBy(window_end, "code").agg(
        F.sum("count").alias("events"),
        *(
            sum_if(lateness >= delay, "count").alias(name)
            for delay, name in loss_cols.items()
        ),
    )
    outcomes = (
        struct(
            lit(delay).alias("allowance_seconds"),
            sum_or_zero("events").alias("events"),
            sum_or_zero(name).alias("lost"),
            count_if(col(name) > 0).alias("windows_hit"),
        )
        for delay, name in loss_cols.items()
    )
    return windows.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))

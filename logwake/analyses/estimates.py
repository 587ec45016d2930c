"""Estimates from mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    stack,
    unix_date,
)

from logwake.functions.times import utc_date
from logwake.operators.parsing import filter_timestamped_requests

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_PRECISION = 14

# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096

# Tracking this many items bounds the error of every count by 0.025% of all rows.
TRACKED_ITEMS = 10_000

# Number of intermediate groups used to combine per-task sketches before the final merge.
_MERGE_GROUPS = 512


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch."""
    return hll_sketch_agg(value, HLL_PRECISION)


def distinct_estimate(value: Column | str) -> Column:
    """Return an aggregate expression for the approximate count of distinct non-null values."""
    return hll_sketch_estimate(distinct_sketch(value))


def estimate_distinct_clients(requests: DataFrame) -> DataFrame:
    """Return the exact request count and approximate distinct IP count per date and status."""
    return (
        filter_timestamped_requests(requests)
        .groupBy(utc_date("event_time").alias("log_date"), "code")
        .agg(
            count("*").alias("requests"), distinct_estimate("ip").alias("ips_estimate")
        )
    )


def build_daily_client_sketches(requests: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of client IPs per ``log_date``."""
    by_date = filter_timestamped_requests(requests).groupBy(
        utc_date("event_time").alias("log_date")
    )
    return by_date.agg(distinct_sketch("ip").alias("sketch"))


def estimate_rolling_audience(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling weekly and cumulative distinct IPs from the daily sketches alone."""
    date_window = Window.orderBy(unix_date("log_date"))
    frame_starts = {"daily": 0, "weekly": -6, "total": Window.unboundedPreceding}
    unions = {
        name: hll_union_agg("sketch").over(date_window.rangeBetween(start, 0))
        for name, start in frame_starts.items()
    }
    estimates = (
        hll_sketch_estimate(u).alias(f"{name}_estimate") for name, u in unions.items()
    )
    return sketches.select("log_date", *estimates)


def estimate_size_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 response sizes per server. Each estimate is an observed value."""
    sketches = (
        requests.where(isnotnull("size"))
        .groupBy("server")
        .agg(
            count("*").alias("responses"),
            kll_sketch_agg_bigint("size", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = (
        kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in (50, 95, 99)
    )
    return sketches.select("server", "responses", *quantiles)


def estimate_heavy_hitters(requests: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the IPs and URLs whose estimated count is at least ``min_share`` of all requests.

    The default guarantees that items at or above 0.5% are included and those below 0.4% are not.
    """
    max_tracked = lit(TRACKED_ITEMS)
    items = requests.select(
        stack(lit(2), lit("ip"), "ip", lit("url"), "url").alias("kind", "item"),
        (spark_partition_id() % _MERGE_GROUPS).alias("group"),
    )
    partial_sketches = items.groupBy("kind", "group").agg(
        count("*").alias("requests"),
        call_function("approx_top_k_accumulate", col("item"), max_tracked).alias(
            "sketch"
        ),
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_by_kind = partial_sketches.groupBy("kind").agg(
        F.sum("requests").alias("requests"),
        call_function("approx_top_k_estimate", merged_sketch, max_tracked).alias("top"),
    )
    return (
        top_by_kind.select("kind", "requests", inline("top"))
        .where(col("count") >= col("requests") * min_share)
        .select("kind", "item", col("count").alias("count_estimate"))
    )

"""Volume of traffic over time, servers and endpoints."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    grouping_id,
    lag,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    unix_seconds,
    when,
    zeroifnull,
)

from logwake.functions.measures import is_error, sum_or_zero
from logwake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    period_start,
    seconds_between,
    add_seconds,
    utc_date,
)
from logwake.functions.urls import extract_path, path_to_route
from logwake.operators.ordered import with_lag_lead, with_trailing_sums
from logwake.operators.parsing import filter_timestamped_requests
from logwake.operators.ranking import exact_percentiles
from logwake.storage import materialize

# Traffic is billed on five-minute slots; the 95th percentile of a day's 288 is its 15th largest.
BILLING_INTERVAL_SECONDS = 5 * MINUTE
BILLED_RANK = 15

# Lifetimes of cached responses, in seconds, that are worth comparing.
CACHE_TTLS = (MINUTE, 10 * MINUTE, HOUR, DAY)


def arrival_gaps(requests: DataFrame) -> DataFrame:
    """Requests in each active second, and the seconds since the active second before it."""
    seconds = (
        filter_timestamped_requests(requests)
        .groupBy("event_time")
        .agg(count("*").alias("requests"))
    )
    days = [period_index("event_time", DAY)]
    linked = with_lag_lead(seconds, [], ["event_time"], [days], previous=["event_time"])
    gap = seconds_between("previous_event_time", "event_time")
    return linked.select("event_time", "requests", gap.alias("gap_seconds"))


def traffic_rollup(requests: DataFrame) -> DataFrame:
    """Requests, addresses and bytes by date, server and status class, with all subtotals.

    ``level`` is the number of dimensions in use. An address has at most one row per finest group.
    In sorted order, a row is its first at every level beyond the dimensions that it shares with
    the row before, so the exact numbers of addresses are plain sums.
    """
    dimensions = ["log_date", "server", "status_class"]
    classified = filter_timestamped_requests(requests).withColumns(
        {
            "log_date": utc_date("event_time"),
            "status_class": (col("code") / 100).cast("int"),
        }
    )
    clients = classified.groupBy(*dimensions, "ip").agg(
        count("*").alias("requests"), F.sum("size").alias("bytes")
    )
    in_order = Window.partitionBy("ip").orderBy(*dimensions)
    changes = (
        when(~lag(name).over(in_order).eqNullSafe(col(name)), level)
        for level, name in enumerate(["ip", *dimensions])
    )
    groups = clients.withColumn("new_from", coalesce(*changes)).rollup(*dimensions)
    level = len(dimensions) - bit_count(grouping_id())
    firsts = array(
        *(count_if(col("new_from") <= n) for n in range(len(dimensions) + 1))
    )
    return groups.agg(
        level.alias("level"),
        F.sum("requests").alias("requests"),
        get(firsts, level).alias("ips"),
        sum_or_zero("bytes").alias("bytes"),
    ).select("level", *dimensions, "requests", "ips", "bytes")


def traffic_per_minute(requests: DataFrame, average_minutes: int = 15) -> DataFrame:
    """Every minute of every date with traffic: requests, errors, bytes and a moving average."""
    start = period_start("event_time", MINUTE).alias("start_time")
    active = materialize(
        filter_timestamped_requests(requests)
        .groupBy(start)
        .agg(
            count("*").alias("requests"),
            count_if(is_error()).alias("errors"),
            F.sum("size").alias("bytes"),
        )
    )
    offsets = explode(sequence(lit(0), lit(DAY - MINUTE), lit(MINUTE)))
    grid = (
        active.select(period_start("start_time", DAY).alias("midnight"))
        .distinct()
        .withColumn("offset", offsets)
        .select(add_seconds("midnight", col("offset")).alias("start_time"))
    )
    minutes = grid.join(active, "start_time", "left").fillna(0)
    reach = (average_minutes - 1) * MINUTE
    summed = with_trailing_sums(minutes, [], "start_time", recent=("requests", reach))
    return summed.withColumn("moving_average", col("recent") / average_minutes).drop(
        "recent"
    )


def compute_endpoint_health(requests: DataFrame) -> DataFrame:
    """Traffic, status classes, error rate and bytes for each route and method."""
    classes = (
        count_if(col("code").between(digit * 100, digit * 100 + 99)).alias(
            f"status_{digit}xx"
        )
        for digit in range(2, 6)
    )
    return requests.groupBy(
        path_to_route(extract_path("url")).alias("route"), "method"
    ).agg(
        count("*").alias("requests"),
        count_distinct("ip").alias("ips"),
        *classes,
        (count_if(is_error()) / count("*")).alias("error_rate"),
        sum_or_zero("size").alias("bytes"),
    )


def compute_size_percentiles(requests: DataFrame) -> DataFrame:
    """The exact distribution of known response sizes for each status."""
    percents = {"min_size": 0, "p50": 50, "p95": 95, "p99": 99, "max_size": 100}
    responses = F.sum("count")
    mean = F.sum(col("size") * col("count")) / responses
    sizes = exact_percentiles(
        requests.where(col("size").isNotNull()),
        ["code"],
        "size",
        percents,
        [responses.alias("responses"), mean.alias("mean_size")],
    )
    return sizes.select("code", "responses", *percents, "mean_size")


def server_peak_load(requests: DataFrame) -> DataFrame:
    """Per server and date: its busiest second and the 95th percentile of five-minute volumes."""
    seconds = (
        filter_timestamped_requests(requests)
        .groupBy("server", col("event_time").alias("peak_time"))
        .agg(count("*").alias("requests"), sum_or_zero("size").alias("bytes"))
        .withColumn("peak_requests", col("requests"))
    )
    # One number that prefers more requests and then the earlier second, so that the aggregation
    # stays on hash tables.
    merit = col("peak_requests") * DAY - pmod(unix_seconds("peak_time"), lit(DAY))
    peaks = [
        F.sum("requests").alias("requests"),
        max_by("peak_time", merit).alias("peak_time"),
        F.max("peak_requests").alias("peak_requests"),
    ]
    slots = seconds.groupBy(
        "server", period_index("peak_time", BILLING_INTERVAL_SECONDS)
    ).agg(*peaks, F.sum("bytes").alias("bytes"))
    largest_first = sort_array(collect_list("bytes"), asc=False)
    billed = zeroifnull(get(largest_first, BILLED_RANK - 1))
    return slots.groupBy("server", utc_date("peak_time").alias("log_date")).agg(
        *peaks, billed.alias("p95_bytes")
    )


def estimate_cache_savings(
    requests: DataFrame, lifetimes: Sequence[int] = CACHE_TTLS
) -> DataFrame:
    """Per route and lifetime, the requests and bytes that a shared cache would spare the servers.

    The cache holds every GET that answered 200 and is emptied at each multiple of the lifetime, so
    a URL is fetched once per period, at its largest size. A cache that lets each response live its
    full time would hit at least as often.
    """
    fetches = filter_timestamped_requests(
        requests.where((col("method") == "GET") & (col("code") == 200))
    )
    sums = [F.sum(name).alias(name) for name in ("requests", "bytes")]
    start = period_start("event_time", math.gcd(*lifetimes)).alias("start_time")
    period = period_index("start_time", col("lifetime_seconds"))
    # No period crosses a cycle, so rows are multiplied by the lifetimes only after their shuffle.
    periods = (
        fetches.withColumns({"requests": lit(1), "bytes": zeroifnull("size")})
        .groupBy("url", start)
        .agg(*sums, F.max("bytes").alias("fetched"))
        .withColumn("cycle", period_index("start_time", math.lcm(*lifetimes)))
        .repartition("url", "cycle")
        .withColumn("lifetime_seconds", explode(lit(list(lifetimes))))
        .groupBy("url", "cycle", "lifetime_seconds", period)
        .agg(*sums, F.max("fetched").alias("fetched"))
    )
    hits = F.sum("requests") - count("*")
    return periods.groupBy(
        path_to_route(extract_path("url")).alias("route"), "lifetime_seconds"
    ).agg(
        *sums,
        hits.alias("hits"),
        (hits / F.sum("requests")).alias("hit_rate"),
        (F.sum("bytes") - F.sum("fetched")).alias("saved_bytes"),
    )

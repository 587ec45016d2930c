"""Session analyses: per-IP sessions, concurrency and the purchase funnel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    stack,
    struct,
    timestamp_seconds,
    unix_seconds,
    xxhash64,
    zeroifnull,
)

from logwake.analyses.site import (
    ADD_TO_BASKET_PATH,
    CHECKOUT_PATH,
    PAYMENT_PATH,
    SESSION_GAP_SECONDS,
    matches_endpoint,
    is_product_view,
)
from logwake.functions.measures import is_error, argmax
from logwake.functions.times import HOUR, period_index, utc_date
from logwake.functions.urls import extract_path
from logwake.operators.funnels import session_funnel
from logwake.operators.joins import broadcast_if_small, estimate_total_bytes
from logwake.operators.ordered import sort_key
from logwake.operators.parsing import filter_timestamped_requests
from logwake.operators.sessions import (
    Measures,
    merge_slots,
    sessionize,
    slot_aggregates,
    slot_of,
)
from logwake.storage import materialize_with_metrics


def session_volume_measures() -> Measures:
    """Return the measures that compute a session's ``requests``, ``errors`` and ``bytes``."""
    return {
        "requests": (F.sum, lit(1)),
        "errors": (F.sum, is_error().cast("int")),
        "bytes": (F.sum, zeroifnull("size")),
    }


def build_client_sessions(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per session, with its traffic totals and entry and exit paths."""
    aggregated = slots_and_paths(requests, gap_seconds)
    is_path_row = isnotnull("path")
    aggregated, metrics = materialize_with_metrics(
        aggregated, bytes=estimate_total_bytes(aggregated, among=is_path_row)
    )
    path_lookup = aggregated.where(is_path_row).select(
        array(*_digest_column_names("entry")), "path"
    )
    path_lookup = broadcast_if_small(path_lookup, metrics.bytes)

    boundary_measures = {
        boundary: (
            agg_func,
            struct(
                "first_time", array(*_digest_column_names(boundary)).alias("digest")
            ),
        )
        for boundary, agg_func in (("entry", F.min), ("exit", F.max))
    }
    slots = aggregated.where(~is_path_row).withColumns(
        {boundary: value for boundary, (_, value) in boundary_measures.items()}
    )
    sessions = merge_slots(
        slots, ["ip"], gap_seconds, {**session_volume_measures(), **boundary_measures}
    )
    for boundary in boundary_measures:
        boundary_paths = path_lookup.toDF("digest", f"{boundary}_path")
        sessions = sessions.join(
            boundary_paths, col(boundary)["digest"] == col("digest")
        ).drop(boundary, "digest")
    return sessions


def slots_and_paths(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute per-IP time slots with entry and exit path digests, and distinct paths, in one pass.

    Fixed-width digests let Spark use hash aggregation. Aggregating the path strings directly
    would require sorting the entire log.
    """
    order_key = sort_key("event_time", "line_id")
    digests = (
        agg_func(xxhash64(lit(salt), "page"), order_key).alias(name)
        for boundary, agg_func in (("entry", min_by), ("exit", max_by))
        for salt, name in enumerate(_digest_column_names(boundary))
    )
    events = filter_timestamped_requests(requests).select(
        "*", slot_of(gap_seconds), extract_path("url").alias("path")
    )
    grouped = events.withColumn("page", col("path"))
    grouped = grouped.groupingSets([["ip", "slot"], ["path"]], "ip", "slot", "path")
    return grouped.agg(*slot_aggregates(session_volume_measures()), *digests)


def _digest_column_names(boundary: str) -> tuple[str, str]:
    return f"{boundary}_high", f"{boundary}_low"


def concurrent_sessions(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count active sessions and peak concurrent sessions per hour, at one-second resolution.

    Sessions are split at hour boundaries, so the sweep line processes each hour independently
    over at most 3,601 rows of start and end events.
    """
    spanned_hours = sequence(
        period_index("start_time", HOUR), period_index("end_time", HOUR)
    )
    sessions = sessionize(
        filter_timestamped_requests(requests), ["ip"], gap_seconds, {}
    )
    hour_start = col("hour") * HOUR
    clipped_start = greatest(unix_seconds("start_time"), hour_start)
    clipped_end = least(unix_seconds("end_time") + 1, hour_start + HOUR)
    boundary_events = stack(lit(2), clipped_start, lit(1), clipped_end, lit(-1)).alias(
        "second", "change"
    )
    deltas_per_second = (
        sessions.withColumn("hour", explode(spanned_hours))
        .select("hour", boundary_events)
        .groupBy("hour", "second")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("opened")
        )
    )
    concurrency = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    hourly_stats = (
        deltas_per_second.withColumn("open", concurrency)
        .groupBy("hour")
        .agg(
            timestamp_seconds(hour_start).alias("start_time"),
            F.sum("opened").alias("sessions"),
            F.max("open").alias("peak_sessions"),
            timestamp_seconds(argmax("second", "open")).alias("peak_time"),
        )
    )
    return hourly_stats.drop("hour")


def build_purchase_funnel(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count sessions per date reaching each stage in order: view, add to basket, checkout, pay."""
    is_success = col("code") == 200
    stages = {
        "viewed": is_product_view(),
        "added": matches_endpoint("POST", ADD_TO_BASKET_PATH)
        & col("code").between(200, 299),
        "checked_out": matches_endpoint("GET", CHECKOUT_PATH) & is_success,
        "paid": matches_endpoint("POST", PAYMENT_PATH) & is_success,
    }
    order_key = sort_key("event_time", "line_id")
    session_stages = session_funnel(
        filter_timestamped_requests(requests),
        ["ip"],
        gap_seconds,
        order_key,
        list(stages.values()),
    )
    stage_counts = (
        count_if(col("stage") == stage_index).alias(name)
        for stage_index, name in enumerate(["sessions", *stages])
    )
    return session_stages.groupBy(utc_date("start_time").alias("log_date")).agg(
        *stage_counts
    )

"""Streaming reports that are updated incrementally from the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from logwake.analyses import clients, status
from logwake.analyses.windows import WINDOW_SECONDS, window_bounds
from logwake.functions.measures import ERROR_CODES
from logwake.functions.times import MINUTE
from logwake.operators.parsing import (
    parse_requests,
    filter_timestamped_requests,
    parse_timestamped_status_events,
)
from logwake.operators.ranking import top_per_group
from logwake.sinks import Table, open_store
from logwake.streaming.writers import (
    snapshot_static_input,
    use_large_state,
    persisted,
    use_small_state,
    start_foreach_batch,
    start_upserts,
    upsert_small_batch,
    with_optional_watermark,
)

LIVE_STATUS = Table(
    "live_http_codes",
    "code int, count bigint, description string, frequence double",
    key=("code",),
)
COMBINED_STATUS = Table(
    "combined_http_codes",
    "code int, history_count bigint, live_count bigint, count bigint, frequence double",
    key=("code",),
)
LIVE_TOP_IPS = Table(
    "live_top_ips",
    "start_time timestamp, position int, ip string, count bigint",
    key=("start_time", "position"),
    time_column="start_time",
    versioned=True,
)
ERROR_RATES = Table(
    "error_rates",
    "start_time timestamp, end_time timestamp, events bigint, errors bigint, error_rate double",
    key=("start_time", "end_time"),
    time_column="start_time",
    versioned=True,
)
_HISTORY_COUNTS = Table("history_counts", "code int, count bigint")


def start_status_report(
    lines: DataFrame, target: str, checkpoint: str
) -> StreamingQuery:
    """Overwrite the status report after every micro-batch. State holds one count per code."""
    store = open_store(lines.sparkSession, target, LIVE_STATUS)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        store.overwrite(status.build_report_from_counts(batch_df))

    counts = status.count_by_status(parse_requests(lines))
    with use_small_state(lines.sparkSession):
        return start_foreach_batch(counts, checkpoint, write_batch, "complete")


def start_combined_status(
    lines: DataFrame, target: str, checkpoint: str, *, history: DataFrame
) -> StreamingQuery:
    """Maintain a status report over the live feed and ``history``, which is aggregated once."""
    store = open_store(lines.sparkSession, target, COMBINED_STATUS)
    history_counts = snapshot_static_input(
        status.count_by_status(history), checkpoint, _HISTORY_COUNTS
    ).read()
    if store.read().isEmpty():
        store.overwrite(status.combine_counts(history_counts, history_counts.limit(0)))

    def write_batch(live_counts: DataFrame, _: int) -> None:
        store.overwrite(status.combine_counts(history_counts, live_counts))

    counts = status.count_by_status(parse_requests(lines))
    with use_small_state(lines.sparkSession):
        return start_foreach_batch(counts, checkpoint, write_batch, "complete")


def start_top_ips(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    *,
    k: int = clients.TOP_CLIENTS,
    window_seconds: int = 5 * MINUTE,
    lateness_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain the top ``k`` IP addresses by request count for each window.

    Counts only increase, so an IP cannot enter the top ``k`` unless its count changes. Each
    micro-batch therefore ranks only its updated totals together with the stored rankings.
    """
    store = open_store(lines.sparkSession, target, LIVE_TOP_IPS)

    @persisted
    def update_rankings(batch_df: DataFrame, _: int) -> None:
        updated_windows = batch_df.select("start_time").distinct()
        stored_top_ips = store.read_around(batch_df).join(
            updated_windows, "start_time", "left_semi"
        )
        candidates = (
            stored_top_ips.drop("position")
            .unionByName(batch_df)
            .groupBy("start_time", "ip")
            .agg(F.max("count").alias("count"))
        )
        top_ips = top_per_group(
            candidates, ["start_time"], clients.ip_ranking_order(), k
        )
        upsert_small_batch(store, top_ips)

    requests = with_optional_watermark(
        filter_timestamped_requests(parse_requests(lines)),
        "event_time",
        lateness_seconds,
    )
    counts = requests.groupBy(
        F.window("event_time", f"{window_seconds} seconds"), "ip"
    ).count()
    totals = counts.select(col("window.start").alias("start_time"), "ip", "count")
    with use_large_state(lines.sparkSession):
        return start_foreach_batch(totals, checkpoint, update_rankings)


def start_sliding_error_rate(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    *,
    window_seconds: int = MINUTE,
    slide_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int | None = None,
) -> StreamingQuery:
    """Upsert the ratio of errors to all status events for each sliding window."""
    events = with_optional_watermark(
        parse_timestamped_status_events(lines), "timestamp", lateness_seconds
    )
    window = F.window(
        "timestamp", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )
    counts = events.groupBy(window).agg(
        count("*").alias("events"),
        count_if(col("code").isin(*map(str, ERROR_CODES))).alias("errors"),
    )
    error_rate = (col("errors") / col("events")).alias("error_rate")
    rates = counts.select(*window_bounds(), "events", "errors", error_rate)
    with use_small_state(lines.sparkSession):
        return start_upserts(rates, target, checkpoint, ERROR_RATES)

"""Track visitor sessions, failed payments and approximate distinct counts on the live feed.

All state is kept in streaming aggregations. They partially aggregate before the shuffle and hold
a bounded value per key, so state per key stays bounded even for a high-traffic IP address.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    explode,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from logwake.analyses.estimates import distinct_estimate
from logwake.analyses.site import PAYMENT_PATH, SESSION_GAP_SECONDS, matches_endpoint
from logwake.analyses.visits import session_volume_measures
from logwake.functions.measures import is_error, is_server_error
from logwake.functions.times import HOUR, MINUTE, seconds_between, add_seconds
from logwake.operators.parsing import parse_requests, filter_timestamped_requests
from logwake.operators.sessions import merge_slots, slot_aggregates
from logwake.sinks import Table
from logwake.streaming.writers import (
    use_large_state,
    use_small_state,
    start_upserts,
    with_optional_watermark,
)

SESSION_SLOTS = Table(
    "session_slots",
    "ip string, slot_start timestamp, first_time timestamp, last_time timestamp, "
    "requests bigint, errors bigint, bytes bigint",
    key=("ip", "slot_start"),
    time_column="slot_start",
    period_seconds=HOUR,
    versioned=True,
)
FAILED_PAYMENTS = Table(
    "failed_payments",
    "ip string, failed_at timestamp, recovered_at timestamp",
    key=("ip", "failed_at"),
    time_column="failed_at",
    period_seconds=HOUR,
    versioned=True,
)
CLIENT_ESTIMATES = Table(
    "client_estimates",
    "start_time timestamp, requests bigint, ips_estimate bigint, ips_hit_estimate bigint",
    key=("start_time",),
    time_column="start_time",
    versioned=True,
)


def start_sessions(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    *,
    lateness_seconds: int | None = None,
) -> StreamingQuery:
    """Upsert activity per IP address and 30-minute slot, from which sessions are derived.

    A late request updates only one slot, even if it bridges two sessions, so stored rows never need
    retracting. :func:`merge_session_slots` merges the slots into sessions, including open ones.
    """
    requests = with_optional_watermark(
        filter_timestamped_requests(parse_requests(lines)),
        "event_time",
        lateness_seconds,
    )
    slots = (
        requests.groupBy("ip", window("event_time", f"{SESSION_GAP_SECONDS} seconds"))
        .agg(*slot_aggregates(session_volume_measures()))
        .withColumn("slot_start", col("window.start"))
    )
    with use_large_state(lines.sparkSession):
        return start_upserts(slots, target, checkpoint, SESSION_SLOTS)


def merge_session_slots(slots: DataFrame) -> DataFrame:
    """Merge the stored slots into sessions, including sessions that are still open."""
    return merge_slots(slots, ["ip"], SESSION_GAP_SECONDS, session_volume_measures())


def start_failed_payments(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    *,
    within_seconds: int = 5 * MINUTE,
    lateness_seconds: int | None = None,
) -> StreamingQuery:
    """Upsert each failed payment with its IP's next success time within ``within_seconds``, if any.

    Payments are grouped into tumbling windows of that length, and each success is also assigned to
    the previous window. State holds only the distinct failure and success timestamps, so arrival
    order does not matter and a failure is emitted immediately rather than after a timeout.
    """
    event_time = col("event_time")
    is_success = col("code") == 200
    payments = filter_timestamped_requests(
        parse_requests(lines).where(
            matches_endpoint("POST", PAYMENT_PATH) & (is_success | is_server_error())
        )
    )
    window_times = when(
        is_success, array(event_time, add_seconds(event_time, -within_seconds))
    ).otherwise(array(event_time))
    watermark_delay = (
        None if lateness_seconds is None else lateness_seconds + within_seconds
    )
    windows = (
        with_optional_watermark(
            payments.withColumn("meets_at", explode(window_times)),
            "meets_at",
            watermark_delay,
        )
        .groupBy("ip", window("meets_at", f"{within_seconds} seconds"))
        .agg(
            collect_set(when(~is_success, event_time)).alias("failures"),
            collect_set(when(is_success, event_time)).alias("successes"),
        )
    )
    recovery_times = F.filter(
        "successes",
        lambda paid_at: seconds_between("failed_at", paid_at).between(
            1, within_seconds
        ),
    )
    failed_payments = windows.withColumn("failed_at", explode("failures")).select(
        "ip", "failed_at", array_min(recovery_times).alias("recovered_at")
    )
    with use_large_state(lines.sparkSession):
        return start_upserts(failed_payments, target, checkpoint, FAILED_PAYMENTS)


def start_client_estimates(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    *,
    lateness_seconds: int | None = None,
) -> StreamingQuery:
    """Upsert per-minute approximate distinct counts of active IPs and IPs that received errors."""
    requests = with_optional_watermark(
        filter_timestamped_requests(parse_requests(lines)),
        "event_time",
        lateness_seconds,
    )
    counts_per_minute = requests.groupBy(window("event_time", "1 minute")).agg(
        count("*").alias("requests"),
        distinct_estimate("ip").alias("ips_estimate"),
        distinct_estimate(when(is_error(), col("ip"))).alias("ips_hit_estimate"),
    )
    estimates = counts_per_minute.withColumn("start_time", col("window.start"))
    with use_small_state(lines.sparkSession):
        return start_upserts(estimates, target, checkpoint, CLIENT_ESTIMATES)

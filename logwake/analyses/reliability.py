"""Reliability analyses: error spikes, availability, broken links and retries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    min_by,
    sqrt,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from logwake.functions.measures import is_server_error, is_served
from logwake.functions.times import (
    HOUR,
    MINUTE,
    period_index,
    period_start,
    seconds_between,
    utc_date,
)
from logwake.functions.urls import extract_path
from logwake.operators.joins import materialize_lookup, salted_join
from logwake.operators.ordered import with_lag_lead, with_trailing_sums
from logwake.operators.parsing import filter_timestamped_requests
from logwake.storage import materialize

# A window is a spike if it reaches this count and exceeds this multiple of the trailing mean.
SPIKE_MIN_COUNT = 5
SPIKE_FACTOR = 3
SPIKE_BASELINE_SECONDS = 5 * MINUTE

# The fraction of requests allowed to fail, and the windows over which burn rate is measured.
ERROR_BUDGET = 0.01
BURN_STEP_SECONDS = 5 * MINUTE
BURN_WINDOWS = {"5m": 5 * MINUTE, "30m": 30 * MINUTE, "1h": HOUR, "6h": 6 * HOUR}

# Per alert, most severe first: the burn rate that both the long and short window must exceed.
# These rates consume 2% and 5% of the monthly error budget within the long window.
BURN_ALERTS = {"fast": (14.4, "1h", "5m"), "slow": (6.0, "6h", "30m")}


def detect_error_spikes(
    counts: DataFrame,
    min_count: int = SPIKE_MIN_COUNT,
    factor: int = SPIKE_FACTOR,
    baseline_seconds: int = SPIKE_BASELINE_SECONDS,
) -> DataFrame:
    """Return windows whose count spikes above ``baseline``, the code's preceding mean count."""
    count = col("count")
    trailing_counts = with_trailing_sums(
        counts, ["code"], "start_time", recent=("count", baseline_seconds)
    )
    scaled_baseline = (col("recent") - count) * seconds_between(
        "start_time", "end_time"
    )
    is_spike = (count >= min_count) & (
        count * baseline_seconds > scaled_baseline * factor
    )
    baseline = (scaled_baseline / baseline_seconds).alias("baseline")
    return trailing_counts.where(is_spike).select(*counts.columns, baseline)


def compute_daily_availability(requests: DataFrame) -> DataFrame:
    """Compute each server's daily and rolling 7-day fraction of requests without a server error."""
    daily_counts = (
        filter_timestamped_requests(requests)
        .groupBy("server", utc_date("event_time").alias("log_date"))
        .agg(*_request_and_failure_counts())
    )
    window_7d = (
        Window.partitionBy("server").orderBy(unix_date("log_date")).rangeBetween(-6, 0)
    )
    successes = col("requests") - col("failures")
    return daily_counts.withColumns(
        {
            "availability": successes / col("requests"),
            "availability_7d": F.sum(successes).over(window_7d)
            / F.sum("requests").over(window_7d),
        }
    )


def compute_error_budget_burn(
    requests: DataFrame, budget: float = ERROR_BUDGET
) -> DataFrame:
    """Compute error budget burn rates and any ``alert`` for each five-minute interval with traffic.

    The burn rate is the failure rate over a trailing window divided by the budget. An alert needs
    a long window to confirm significant impact and a short one to confirm that it is ongoing, as
    in Beyer et al., "The Site Reliability Workbook", chapter 5.
    """
    interval_counts = (
        filter_timestamped_requests(requests)
        .groupBy(period_start("event_time", BURN_STEP_SECONDS).alias("start_time"))
        .agg(*_request_and_failure_counts())
    )
    sum_specs = {
        f"{column}_{name}": (column, seconds - BURN_STEP_SECONDS)
        for name, seconds in BURN_WINDOWS.items()
        for column in ("requests", "failures")
    }
    burn_rates = {
        name: col(f"failures_{name}") / col(f"requests_{name}") / budget
        for name in BURN_WINDOWS
    }
    alerts = (
        when(
            least(burn_rates[long_window], burn_rates[short_window]) > threshold, alert
        )
        for alert, (threshold, long_window, short_window) in BURN_ALERTS.items()
    )
    return with_trailing_sums(interval_counts, [], "start_time", **sum_specs).select(
        *interval_counts.columns,
        *(rate.alias(f"burn_{name}") for name, rate in burn_rates.items()),
        coalesce(*alerts).alias("alert"),
    )


def detect_server_outliers(
    requests: DataFrame, min_failures: int = 3, min_score: float = 3.0
) -> DataFrame:
    """Return the hours in which a server's failure rate was significantly above that of its peers.

    ``score`` is a two-proportion z-test statistic, so an incident that affects all servers equally,
    such as a database outage, produces no outliers.
    """
    hourly_counts = (
        filter_timestamped_requests(requests)
        .groupBy("server", period_start("event_time", HOUR).alias("start_time"))
        .agg(*_request_and_failure_counts())
    )
    server_requests = col("requests")
    server_failures = col("failures")
    hour_window = Window.partitionBy("start_time")
    total_requests = F.sum(server_requests).over(hour_window)
    total_failures = F.sum(server_failures).over(hour_window)
    pooled_rate = total_failures / total_requests
    peer_rate = try_divide(
        total_failures - server_failures, total_requests - server_requests
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * try_divide(total_requests / server_requests, total_requests - server_requests)
    )
    scored = hourly_counts.withColumns(
        {
            "failure_rate": server_failures / server_requests,
            "peer_failure_rate": peer_rate,
            "score": try_divide(
                server_failures / server_requests - peer_rate, sqrt(variance)
            ),
        }
    )
    return scored.where((server_failures >= min_failures) & (col("score") >= min_score))


def broken_links(requests: DataFrame) -> DataFrame:
    """Find paths that returned 404 to a GET and have not been served successfully since."""
    is_not_found = col("code") == 404
    get_requests = filter_timestamped_requests(
        requests.where((col("method") == "GET") & (is_not_found | is_served()))
    )
    # Aggregate successes to one row per path, and 404s to one row per path, IP and second.
    outcomes = materialize(
        get_requests.groupBy(
            extract_path("url").alias("path"),
            when(is_not_found, col("ip")).alias("ip"),
            when(is_not_found, col("event_time")).alias("missed_at"),
        ).agg(F.count("*").alias("count"), F.max("event_time").alias("last_ok"))
    )
    successes = outcomes.where(isnull("missed_at")).select("path", "last_ok")
    not_found_counts = outcomes.where(isnotnull("missed_at")).drop("last_ok")
    return (
        salted_join(not_found_counts, successes, ["path"], ["ip", "missed_at"], "left")
        .where(isnull("last_ok") | (col("missed_at") > col("last_ok")))
        .groupBy("path", "last_ok")
        .agg(
            F.min("missed_at").alias("broken_since"),
            F.sum("count").alias("misses"),
            count_distinct("ip").alias("ips"),
        )
    )


def retry_outcomes(requests: DataFrame, within_seconds: int = MINUTE) -> DataFrame:
    """Match each HTTP 500 to the same client's first retry within ``within_seconds``, if any.

    A retry must fall in the failure's time bucket or the next, so a semi-join filters out the rest
    of the log. The join key is a compact hash, since false positives do not affect the result.
    The remaining rows are deduplicated by request key and second before sorting.
    """
    request_key = ["ip", "method", "url"]
    period = period_index("event_time", within_seconds)
    period_hash = xxhash64(*request_key, period)
    next_period_hash = xxhash64(*request_key, period + 1)
    attempts = filter_timestamped_requests(requests).select(
        *request_key, "event_time", "line_id", "code"
    )
    failures = materialize(attempts.where(col("code") == 500).drop("code"))
    candidate_hashes = failures.select(
        explode(array(period_hash, next_period_hash)).alias("tag")
    ).distinct()
    deduplicated = (
        attempts.withColumn("tag", period_hash)
        .join(materialize_lookup(candidate_hashes), "tag", "left_semi")
        .groupBy(*request_key, "event_time")
        .agg(F.min("line_id").alias("line_id"), min_by("code", "line_id").alias("code"))
    )
    hour_buckets = [period_index("event_time", HOUR)]
    with_next_attempt = with_lag_lead(
        deduplicated,
        request_key,
        ["event_time"],
        [hour_buckets],
        following=["event_time", "line_id", "code"],
    )
    retry_delay = seconds_between("event_time", "next_event_time")
    retries = materialize_lookup(
        with_next_attempt.where(retry_delay <= within_seconds).drop("line_id", "code")
    )
    return failures.join(retries, [*request_key, "event_time"], "left").select(
        "line_id",
        col("next_line_id").alias("retry_line_id"),
        col("next_code").alias("retry_code"),
        retry_delay.cast("int").alias("wait_seconds"),
    )


def _request_and_failure_counts() -> list[Column]:
    return [
        F.count("*").alias("requests"),
        count_if(is_server_error()).alias("failures"),
    ]

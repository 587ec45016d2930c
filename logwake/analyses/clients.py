"""Rankings, profiles and audience metrics by client IP.

Every function aggregates by IP first, so partial aggregation reduces a hot key, such as a busy
gateway, to a few rows per task before the first shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    zeroifnull,
)

from logwake.analyses.site import authenticated_user
from logwake.functions.measures import is_error, argmax, sum_if
from logwake.functions.times import utc_date
from logwake.functions.urls import extract_path
from logwake.operators.ordered import with_running_aggregates
from logwake.operators.parsing import filter_timestamped_requests
from logwake.operators.ranking import top_per_group
from logwake.storage import materialize

TOP_CLIENTS = 10


def ip_ranking_order() -> list[Column]:
    """Return the sort order for all IP rankings: count descending, then IP string ascending."""
    return [desc("count"), asc("ip")]


def count_by_ip(requests: DataFrame) -> DataFrame:
    """Count requests per ``ip``, comparing IPs as exact strings."""
    return requests.groupBy("ip").count()


def get_top_counts(counts: DataFrame, k: int = TOP_CLIENTS) -> DataFrame:
    """Return the ``k`` largest counts. Each task keeps a local top ``k``, avoiding a full sort."""
    return counts.orderBy(*ip_ranking_order()).limit(k)


def get_top_ips(requests: DataFrame, k: int = TOP_CLIENTS) -> DataFrame:
    """Return the ``k`` IPs with the most requests."""
    return get_top_counts(count_by_ip(requests), k)


def previous_day_value(key: str, value_col: str) -> Column:
    """Return the key's value on the calendar day before ``log_date``, or 0 if there is none."""
    previous_day_window = (
        Window.partitionBy(key).orderBy(unix_date("log_date")).rangeBetween(-1, -1)
    )
    return zeroifnull(F.sum(value_col).over(previous_day_window))


def get_daily_top_ips(requests: DataFrame, k: int = TOP_CLIENTS) -> DataFrame:
    """Return the top ``k`` IPs per day, with their traffic share and previous-day count."""
    daily = (
        filter_timestamped_requests(requests)
        .groupBy(utc_date("event_time").alias("log_date"), "ip")
        .count()
    )
    daily = materialize(
        daily.withColumn("previous_count", previous_day_value("ip", "count"))
    )
    totals = daily.groupBy("log_date").agg(F.sum("count").alias("total"))
    top_ips = top_per_group(daily, ["log_date"], ip_ranking_order(), k).join(
        totals, "log_date"
    )
    share = (col("count") / col("total")).alias("share")
    return top_ips.select(
        "log_date", "position", "ip", "count", share, "previous_count"
    )


def compute_client_concentration(requests: DataFrame) -> DataFrame:
    """Rank all IPs by request count and compute the cumulative traffic share at each rank."""
    ranked = with_running_aggregates(
        count_by_ip(requests),
        [],
        ip_ranking_order(),
        sums={"position": lit(1), "so_far": col("count")},
        totals={"total": col("count")},
    )
    share = (col("so_far") / col("total")).alias("cumulative_share")
    return ranked.select("ip", "count", "position", share)


def build_client_profiles(requests: DataFrame) -> DataFrame:
    """Summarize each IP's volume, errors, distinct paths and accounts, and activity period.

    Grouping sets aggregate each IP by path, account and day in one pass. Totals are summed from
    the path grouping set only.
    """
    enriched = requests.withColumns(
        {
            "path": extract_path("url"),
            "account": authenticated_user(),
            "day": utc_date("event_time"),
        }
    )
    grouping_sets = [["ip", "path"], ["ip", "account"], ["ip", "day"]]
    subtotals = enriched.groupingSets(
        grouping_sets, "ip", "path", "account", "day"
    ).agg(
        count("*").alias("requests"),
        count_if(is_error()).alias("errors"),
        F.sum("size").alias("bytes"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    is_path_row = col("path").isNotNull()
    return subtotals.groupBy("ip").agg(
        *(
            sum_if(is_path_row, name).alias(name)
            for name in ("requests", "errors", "bytes")
        ),
        count("path").alias("paths"),
        count("account").alias("users"),
        argmax("path", "requests").alias("top_path"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        count("day").alias("active_days"),
    )


def retention_cohorts(requests: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts of IPs grouped by first-seen date."""
    active_days = _get_active_days(requests).withColumn(
        "cohort_date", F.min("log_date").over(Window.partitionBy("ip"))
    )
    days_later = datediff("log_date", "cohort_date").alias("days_later")
    active_counts = active_days.groupBy("cohort_date", days_later).agg(
        count("*").alias("active_ips")
    )
    # Every member is active on day 0, so the largest count is the cohort's size.
    cohort_size = F.max("active_ips").over(Window.partitionBy("cohort_date"))
    return active_counts.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_ips") / cohort_size}
    )


def active_clients(requests: DataFrame, week_days: int = 7) -> DataFrame:
    """Compute exact daily, new, lost and weekly active IP counts for every date with traffic.

    Each active day contributes to the weekly count until the IP's next active day, for at most a
    week. Rows are aggregated by that duration before exploding, so IP sets are never replicated.
    """
    ip_window = Window.partitionBy("ip").orderBy("log_date")
    days_until_next = datediff(lead("log_date").over(ip_window), "log_date")
    intervals = _get_active_days(requests).select(
        "log_date",
        lag("log_date").over(ip_window).isNull().alias("is_new"),
        least(days_until_next, lit(week_days + 1)).alias("reach"),
    )
    age = col("age")
    exploded = (
        intervals.groupBy("log_date", "is_new", "reach")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
    )
    daily_counts = exploded.groupBy(date_add("log_date", age).alias("log_date")).agg(
        sum_if(age == 0, "count").alias("daily_ips"),
        sum_if((age == 0) & col("is_new"), "count").alias("new_ips"),
        sum_if(age == 1, "count").alias("lost_ips"),
        sum_if(age < week_days, "count").alias("weekly_ips"),
    )
    return daily_counts.where(col("daily_ips") > 0)


def _get_active_days(requests: DataFrame) -> DataFrame:
    return (
        filter_timestamped_requests(requests)
        .select("ip", utc_date("event_time").alias("log_date"))
        .distinct()
    )

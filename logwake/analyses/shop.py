"""E-commerce analyses: search terms, product views, referrers and campaign attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    regexp_replace,
    stack,
    struct,
    trim,
    when,
)

from logwake.analyses.clients import previous_day_value
from logwake.analyses.site import (
    PAYMENT_PATH,
    SEARCH_PATH,
    matches_endpoint,
    filter_product_views,
)
from logwake.functions.times import DAY, WEEK, period_index, seconds_between, utc_date
from logwake.functions.urls import (
    ascii_lower,
    form_decoded,
    extract_query_parameter,
    extract_path,
    web_host,
)
from logwake.operators.cooccurrence import top_cooccurrences
from logwake.operators.ordered import with_running_aggregates
from logwake.operators.parsing import with_non_null_column, filter_timestamped_requests
from logwake.operators.ranking import top_per_group

NO_REFERRER = "(none)"


def count_search_terms(requests: DataFrame) -> DataFrame:
    """Count searches and distinct IPs per term, normalizing URL encoding, ASCII case and spaces."""
    decoded_query = form_decoded(col("query"))
    term = trim(regexp_replace(ascii_lower(decoded_query), " +", " "))
    searches = requests.where(extract_path("url") == SEARCH_PATH)
    searches = searches.select(
        "ip", extract_query_parameter(col("url"), "q").alias("query")
    )
    return (
        with_non_null_column(searches, "term", nullif(term, lit("")))
        .groupBy("term")
        .agg(count("*").alias("searches"), count_distinct("ip").alias("ips"))
    )


def summarize_referrer_hosts(combined_requests: DataFrame) -> DataFrame:
    """Count requests, distinct IPs, distinct user agents and 404s per referrer host."""
    host = coalesce(web_host("referrer"), lit(NO_REFERRER))
    return (
        combined_requests.withColumn("host", host)
        .groupBy("host")
        .agg(
            count("*").alias("requests"),
            count_distinct("ip").alias("ips"),
            count_distinct("agent").alias("agents"),
            count_if(col("code") == 404).alias("not_found"),
        )
    )


def find_trending_products(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products per date by day-over-day increase in views."""
    daily_views = (
        filter_product_views(requests)
        .groupBy(utc_date("event_time").alias("log_date"), "product")
        .agg(count("*").alias("views"))
        .withColumn("previous_views", previous_day_value("product", "views"))
    )
    increase = col("views") - col("previous_views")
    trending = top_per_group(
        daily_views.where(increase > 0), ["log_date"], [increase.desc(), "product"], k
    )
    return trending.select("log_date", "position", "product", "views", "previous_views")


def find_coviewed_products(
    requests: DataFrame, k: int = 5, min_shared_ips: int = 2
) -> DataFrame:
    """Return each product's top ``k`` co-viewed products, ranked by the number of shared IPs."""
    views = (
        filter_product_views(requests).select("ip", "product").toDF("member", "item")
    )
    cooccurrences = top_cooccurrences(views, k, min_shared_ips)
    return cooccurrences.toDF(
        "product", "position", "other_product", "shared_ips", "overlap"
    )


def campaign_attribution(
    requests: DataFrame, lookback_seconds: int = WEEK
) -> DataFrame:
    """Attribute each purchase to its IP's last campaign touch within the lookback window.

    Unattributed purchases are grouped under a null campaign. To avoid joining touches to
    purchases, both are aggregated per second and the latest touch is forward-filled.
    """
    campaign = col("campaign")
    is_purchase = col("bought")
    events = filter_timestamped_requests(requests).withColumns(
        {
            "campaign": nullif(
                extract_query_parameter(col("url"), "campaign"), lit("")
            ),
            "bought": matches_endpoint("POST", PAYMENT_PATH) & (col("code") == 200),
        }
    )
    counts_per_second = (
        events.where(campaign.isNotNull() | is_purchase)
        .groupBy("ip", "event_time", campaign)
        .agg(
            count(campaign).alias("touches"),
            count_if(is_purchase).alias("purchases"),
            F.max("line_id").alias("line_id"),
        )
    )
    touch = when(campaign.isNotNull(), struct("event_time", "line_id", campaign))
    day_bucket = period_index("event_time", DAY)
    with_last_touch = with_running_aggregates(
        counts_per_second, ["ip"], ["event_time"], day_bucket, maxima={"latest": touch}
    )

    within_lookback = (
        seconds_between("latest.event_time", "event_time") <= lookback_seconds
    )
    zero = lit(0).cast("bigint")
    touch_row = (campaign, col("touches"), zero)
    purchase_row = (
        when(within_lookback, col("latest.campaign")),
        zero,
        col("purchases"),
    )
    attributions = with_last_touch.select(
        "ip",
        stack(lit(2), *touch_row, *purchase_row).alias(
            "campaign", "touches", "purchases"
        ),
    )
    return (
        attributions.where(col("touches") + col("purchases") > 0)
        .groupBy(campaign)
        .agg(
            F.sum("touches").alias("touches"),
            F.sum("purchases").alias("purchases"),
            count_distinct(when(col("purchases") > 0, col("ip"))).alias("buyers"),
        )
    )

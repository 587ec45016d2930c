"""Client behaviour features shared by the models."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from logwake.analyses.site import authenticated_user, is_page_view
from logwake.functions.measures import is_server_error, sum_if
from logwake.functions.times import MINUTE, period_index
from logwake.functions.urls import extract_path

# Smoothing pseudocount added to the denominator of each ratio, so that a single 404 does not look
# like a scan.
_PRIOR_REQUESTS = 5


def _build_request_indicators() -> dict[str, Column]:
    code, url = col("code"), col("url")
    return {
        "page": is_page_view(),
        "static": url.startswith("/static/"),
        "api": url.startswith("/api/"),
        "robots_file": url == "/robots.txt",
        "query": url.contains("?"),
        "write": ~col("method").isin("GET", "HEAD"),
        "signed_in": authenticated_user().isNotNull(),
        "cached": code == 304,
        "refused": code == 401,
        "missing": code.isin(403, 404),
        "throttled": code == 429,
        "failed": is_server_error(),
    }


def extract_behaviour_features(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one feature row per key: volume, request rate, path diversity and indicator ratios.

    Two grouping sets compute the per-path and per-minute counts in one pass over the requests.
    """
    indicators = _build_request_indicators()
    flagged_requests = requests.select(
        *keys,
        extract_path("url").alias("path"),
        period_index("event_time", MINUTE).alias("minute"),
        *(condition.alias(name) for name, condition in indicators.items()),
    )
    counts = flagged_requests.groupingSets(
        [[*keys, "path"], [*keys, "minute"]], *keys, "path", "minute"
    ).agg(
        count("*").alias("requests"),
        *(count_if(name).alias(name) for name in indicators),
    )
    is_path_group = isnotnull("path")
    is_minute_group = isnotnull("minute")
    total = sum_if(is_path_group, "requests")
    smoothed_total = total + _PRIOR_REQUESTS
    return counts.groupBy(*keys).agg(
        log(total).alias("volume"),
        log(total / greatest(count("minute"), lit(1))).alias("pace"),
        log1p(zeroifnull(F.max(when(is_minute_group, col("requests"))))).alias("burst"),
        ((total - count("path")) / smoothed_total).alias("repeat_share"),
        *(
            (sum_if(is_path_group, name) / smoothed_total).alias(f"{name}_share")
            for name in indicators
        ),
    )


def weighted_sum(
    feature_cols: Sequence[str], weights: Iterable[float], intercept: float
) -> Column:
    """Return the weighted sum of the feature columns plus ``intercept``."""
    terms = (
        f"{float(weight)!r}D * `{name}`" for name, weight in zip(feature_cols, weights)
    )
    return expr(" + ".join([f"{float(intercept)!r}D", *terms]))

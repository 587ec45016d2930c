"""Unsupervised anomaly detection on the hourly behaviour of IP addresses."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    element_at,
    exp,
    lit,
    posexplode,
    sqrt,
    struct,
)

from logwake.functions.times import HOUR, period_start
from logwake.models.behaviour import extract_behaviour_features, weighted_sum
from logwake.operators.ordered import with_running_aggregates
from logwake.operators.parsing import filter_timestamped_requests
from logwake.storage import materialize

# An hour is anomalous if its root mean square deviation from the baseline, across features,
# exceeds this many standard deviations.
ANOMALY_THRESHOLD = 2.0

# Added to every variance so that a near-constant feature cannot dominate the distance.
_VARIANCE_FLOOR = 0.05**2


def rank_anomalous_clients(requests: DataFrame) -> DataFrame:
    """Rank IP addresses by their most anomalous hour.

    The baseline is the mean and covariance of the hourly features of all addresses. It is fitted
    twice, the second time without the first fit's outliers, so that attackers do not skew it.
    ``score`` is the Mahalanobis distance normalised for the number of features, ``start_time`` is
    the highest-scoring hour, and ``reason`` is the feature with the largest deviation.
    """
    hourly_requests = filter_timestamped_requests(requests).withColumn(
        "start_time", period_start("event_time", HOUR)
    )
    hourly_features = materialize(
        extract_behaviour_features(hourly_requests, ["ip", "start_time"])
    )
    feature_cols = hourly_features.drop("ip", "start_time").columns

    inliers = _with_anomaly_score(hourly_features, hourly_features, feature_cols).where(
        col("score") <= ANOMALY_THRESHOLD
    )
    scored = _with_anomaly_score(hourly_features, inliers, feature_cols)
    top_feature_pos = array_position("squares", array_max("squares")).cast("int")
    hour_summary = struct(
        F.round("score", 6).alias("score"),
        "start_time",
        F.round(exp("volume")).cast("bigint").alias("requests"),
        element_at(lit(feature_cols), top_feature_pos).alias("reason"),
    )
    clients = scored.groupBy("ip").agg(
        F.max(hour_summary).alias("worst"),
        count("*").alias("active_hours"),
        count_if(col("score") > ANOMALY_THRESHOLD).alias("unusual_hours"),
    )
    flattened = clients.select("ip", "worst.*", "active_hours", "unusual_hours")
    return with_running_aggregates(
        flattened, [], [desc("score"), "ip"], sums={"position": lit(1)}
    )


def _with_anomaly_score(
    df: DataFrame, baseline: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Add the squared whitened deviations from the baseline (``squares``) and the ``score``."""
    means, whitening = _fit_whitening(baseline, feature_cols)
    deviations = (weighted_sum(feature_cols, row, -row @ means) for row in whitening)
    sum_of_squares = sum(col("squares")[index] for index in range(len(feature_cols)))
    squared = df.withColumn(
        "squares", array(*(F.pow(value, 2) for value in deviations))
    )
    return squared.withColumn("score", sqrt(sum_of_squares / len(feature_cols)))


def _fit_whitening(
    df: DataFrame, feature_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature means and the symmetric inverse square root of the covariance matrix.

    Symmetric (ZCA) whitening stays closer to the original axes than any other whitening
    transform, so each component can still be attributed to a feature.
    """
    value = col("value")
    moments = (
        df.select(
            *feature_cols, posexplode(array(*feature_cols)).alias("index", "value")
        )
        .groupBy("index")
        .agg(avg(value), array(*(avg(value * col(name)) for name in feature_cols)))
    )
    means = np.zeros(len(feature_cols))
    products = np.zeros((len(feature_cols), len(feature_cols)))
    for index, mean, mean_products in moments.collect():
        means[index], products[index] = mean, mean_products
    variances, eigenvectors = np.linalg.eigh(products - np.outer(means, means))
    return (
        means,
        eigenvectors @ np.diag((variances + _VARIANCE_FLOOR) ** -0.5) @ eigenvectors.T,
    )

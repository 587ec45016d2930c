"""Behavioural segmentation of client IP addresses."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
)

from logwake.functions.urls import extract_path
from logwake.storage import materialize

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def segment_clients(
    requests: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each IP's request count, failure ratio, GET ratio, path variety and ``segment``.

    Segments are assigned by k-means on the log request count and the three ratios, each
    standardized to mean 0 and variance 1.
    """
    request_count = count("*")
    clients = materialize(
        requests.groupBy("ip").agg(
            request_count.alias("requests"),
            (count_if(col("code") >= 400) / request_count).alias("failed_share"),
            (count_if(col("method") == "GET") / request_count).alias("get_share"),
            (count_distinct(extract_path("url")) / request_count).alias("path_variety"),
        )
    )
    features = [
        log("requests"),
        col("failed_share"),
        col("get_share"),
        col("path_variety"),
    ]
    means, stddevs = clients.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(features, means, stddevs)
        if stddev is not None and stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return clients.withColumn("segment", lit(0))

    features_df = clients.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=30, tol=1e-2, predictionCol="segment"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")

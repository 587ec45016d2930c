"""Sketch-based approximate queries, tested against error bounds instead of reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from logwake.analyses import estimates
from logwake.jobs import audience
from logwake.plans.inputs import read_log_requests
from logwake.storage import new_shared_path


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct IPs per day and status code."""
    return estimates.estimate_distinct_clients(read_log_requests(spark, data_dir))


def approx_rolling_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time distinct clients from one stored sketch per day."""
    sketch_path = new_shared_path(spark, "audience")
    audience.add_client_sketches(read_log_requests(spark, data_dir), sketch_path)
    return audience.estimate_audience(spark, sketch_path)


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of response size per server, without sorting."""
    return estimates.estimate_size_quantiles(read_log_requests(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs and URLs that account for roughly 0.5% or more of all requests."""
    return estimates.estimate_heavy_hitters(read_log_requests(spark, data_dir))

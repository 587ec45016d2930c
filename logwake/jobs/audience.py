"""Daily HLL sketches for estimating distinct clients over any period without rescanning logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_union_agg, trunc

from logwake.analyses.estimates import (
    build_daily_client_sketches,
    estimate_rolling_audience,
)
from logwake.sinks import Table, open_store
from logwake.storage import materialize

CLIENT_SKETCHES = Table(
    "client_sketches",
    "log_date date, sketch binary, month date",
    key=("month", "log_date"),
    partitions=("month",),
    versioned=True,
)


def add_client_sketches(requests: DataFrame, target: str) -> None:
    """Merge the requests' client IPs into the stored sketch for each date.

    Sketches ignore duplicates, so it is safe to add late-arriving files or reprocess a file.
    """
    store = open_store(requests.sparkSession, target, CLIENT_SKETCHES)
    incoming = materialize(build_daily_client_sketches(requests))
    existing = (
        store.read().join(incoming, "log_date", "left_semi").select(*incoming.columns)
    )
    merged = (
        incoming.union(existing)
        .groupBy("log_date")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    store.upsert(materialize(merged.withColumn("month", trunc("log_date", "month"))))


def estimate_audience(spark: SparkSession, target: str) -> DataFrame:
    """Estimate daily, weekly and all-time distinct IPs for every date with a stored sketch."""
    return estimate_rolling_audience(open_store(spark, target, CLIENT_SKETCHES).read())

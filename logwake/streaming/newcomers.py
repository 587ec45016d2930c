"""Detect IP addresses in the live feed that do not appear in the historical logs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from logwake.functions.measures import is_error
from logwake.operators.parsing import parse_requests, filter_timestamped_requests
from logwake.sinks import Table
from logwake.streaming.combining import pre_aggregate_within_partitions
from logwake.streaming.writers import (
    snapshot_static_input,
    use_large_state,
    start_upserts,
)

NEW_CLIENTS = Table(
    "new_clients",
    "ip string, first_seen timestamp, last_seen timestamp, requests bigint, errors bigint",
    key=("ip",),
    versioned=True,
)
_KNOWN_CLIENTS = Table("known_clients", "ip string")

# Sentinels stored in place of totals for known IPs. Aggregating more requests never changes them.
_KNOWN_CLIENT_SENTINELS = {
    "first_seen": -math.inf,
    "last_seen": math.inf,
    "requests": math.inf,
    "errors": math.inf,
}


def start_new_clients(
    lines: DataFrame, target: str, checkpoint: str, *, history: DataFrame
) -> StreamingQuery:
    """Upsert running totals for IP addresses that do not appear in ``history``.

    Historical IPs are read once, in the first micro-batch, to seed the state with sentinel values.
    Each later micro-batch looks up only its own IPs in the state store.
    """
    spark = lines.sparkSession
    snapshot = snapshot_static_input(
        history.select("ip").distinct(), checkpoint, _KNOWN_CLIENTS
    )
    known_ips = spark.readStream.schema(_KNOWN_CLIENTS.schema).parquet(snapshot.path)

    epoch_seconds = unix_seconds("event_time")
    requests = filter_timestamped_requests(parse_requests(lines)).select(
        "ip",
        epoch_seconds,
        epoch_seconds,
        lit(1).cast("bigint"),
        is_error().cast("bigint"),
    )
    partial_totals = pre_aggregate_within_partitions(
        requests.toDF(*NEW_CLIENTS.schema.names),
        first_seen="min",
        last_seen="max",
        requests="sum",
        errors="sum",
    )
    totals = _aggregate_new_clients(
        partial_totals.unionByName(known_ips, allowMissingColumns=True)
    )
    timestamp_columns = {
        name: timestamp_seconds(name) for name in ("first_seen", "last_seen")
    }
    with use_large_state(spark):
        return start_upserts(
            totals.withColumns(timestamp_columns), target, checkpoint, NEW_CLIENTS
        )


def _aggregate_new_clients(df: DataFrame) -> DataFrame:
    """Compute running totals per new IP. A row with null totals permanently marks its IP as known.

    Every historical IP is processed here, so this uses built-in aggregates to avoid a Python call
    per key. Epoch seconds and counts are held in state as doubles, which are exact up to 2**53.
    """
    filled_columns = {
        name: coalesce(name, lit(sentinel))
        for name, sentinel in _KNOWN_CLIENT_SENTINELS.items()
    }
    totals = (
        df.withColumns(filled_columns)
        .groupBy("ip")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
        )
    )
    new_clients = totals.where(col("requests") != _KNOWN_CLIENT_SENTINELS["requests"])
    return new_clients.withColumns(
        {name: col(name).cast("bigint") for name in _KNOWN_CLIENT_SENTINELS}
    )

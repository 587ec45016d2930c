"""Traffic by registered CIDR block."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    isnotnull,
    max_by,
    substring_index,
    when,
)

from logwake.functions.addresses import ipv4_number, is_ipv4_block, network_prefix
from logwake.functions.measures import is_error
from logwake.operators.joins import materialize_lookup


def traffic_by_network(requests: DataFrame, networks: DataFrame) -> DataFrame:
    """Count requests, IPs and errors per network, assigning clients by longest prefix match.

    Unmatched and non-IPv4 clients share one row with null network columns. To allow an equi-join,
    each distinct IP is truncated to every prefix length in use, of which there are at most 33.
    """
    blocks = materialize_lookup(_parse_cidr_blocks(networks))
    prefix_lengths = blocks.agg(collect_set("length")).scalar()
    clients = requests.groupBy("ip").agg(
        count("*").alias("requests"), count_if(is_error()).alias("errors")
    )
    client_prefixes = (
        clients.withColumns(
            {"address": ipv4_number(col("ip")), "lengths": prefix_lengths}
        )
        .withColumn("length", explode_outer(when(isnotnull("address"), col("lengths"))))
        .withColumn("prefix", network_prefix(col("address"), col("length")))
    )
    client_networks = (
        client_prefixes.join(blocks, ["length", "prefix"], "left")
        .groupBy(*clients.columns)
        .agg(max_by("network_id", when(isnotnull("network_id"), col("length"))))
        .toDF(*clients.columns, "network_id")
    )
    totals = client_networks.groupBy("network_id").agg(
        F.sum("requests").alias("requests"),
        count("*").alias("ips"),
        F.sum("errors").alias("errors"),
    )
    enriched = totals.join(networks, "network_id", "left")
    return enriched.select(
        "network_id", "cidr", "owner_name", "requests", "ips", "errors"
    )


def _parse_cidr_blocks(networks: DataFrame) -> DataFrame:
    """Parse valid IPv4 blocks and deduplicate on ``length`` and ``prefix``, keeping the lowest id."""
    cidr = col("cidr")
    prefix_length = substring_index(cidr, "/", -1).try_cast("int")
    prefix = network_prefix(ipv4_number(substring_index(cidr, "/", 1)), prefix_length)
    return (
        networks.where(is_ipv4_block(cidr))
        .groupBy(prefix_length.alias("length"), prefix.alias("prefix"))
        .agg(F.min("network_id").alias("network_id"))
    )

"""Identity resolution: cluster client IPs that belong to the same users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull

from logwake.analyses.site import authenticated_user
from logwake.operators.graphs import connected_components
from logwake.operators.joins import materialize_lookup
from logwake.storage import materialize


def build_identity_clusters(requests: DataFrame, max_accounts: int = 10) -> DataFrame:
    """Cluster IPs that are transitively linked by shared accounts.

    An IP with more than ``max_accounts`` accounts is treated as a shared gateway and adds no edges.
    Each IP is returned with its ``cluster``, labelled by the smallest member, and cluster totals.
    """
    ip_account_counts = materialize(
        requests.groupBy("ip", authenticated_user().alias("account")).count()
    )
    clients = ip_account_counts.groupBy("ip").agg(
        F.sum("count").alias("requests"), count("account").alias("accounts")
    )
    gateways = materialize_lookup(
        clients.where(col("accounts") > max_accounts).select("ip")
    )
    non_gateway_pairs = ip_account_counts.where(isnotnull("account")).join(
        gateways, "ip", "left_anti"
    )

    # Linking an account's IPs to a single hub gives the same components as linking all pairs.
    hubs = materialize_lookup(
        non_gateway_pairs.groupBy("account").agg(F.min("ip").alias("target"))
    )
    edges = non_gateway_pairs.join(hubs, "account").select(
        col("ip").alias("source"), "target"
    )
    components = connected_components(edges).withColumnRenamed("node", "ip")
    members = materialize(
        clients.join(components, "ip", "left").select(
            "ip", "requests", coalesce("component", "ip").alias("component")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("ip").alias("cluster"),
        count("*").alias("cluster_ips"),
        F.sum("requests").alias("cluster_requests"),
    )
    return members.join(materialize_lookup(clusters), "component").drop(
        "component", "requests"
    )

"""Next-product recommendations for each IP address."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, log1p, sequence

from logwake.analyses.site import filter_product_views
from logwake.functions.measures import argmax
from logwake.functions.times import utc_date
from logwake.operators.joins import materialize_lookup
from logwake.operators.ordered import with_running_aggregates
from logwake.operators.ranking import top_per_group
from logwake.storage import materialize

# Top ranks are hot join keys: nearly every IP needs them, and only crawlers go past this rank.
_HEAD_RANKS = 1000


def recommend_products(
    requests: DataFrame, cutoff: datetime.date, k: int = 5
) -> DataFrame:
    """Return the top ``k`` unviewed products per IP, based on its views before ``cutoff``.

    The model assumes a visitor picks an aisle by personal affinity, then a product by its
    popularity in that aisle. Once the visited aisles have no unviewed products, it falls back to
    global popularity. View counts are log-scaled so that no single IP dominates the ranking.

    If a visitor has viewed ``n`` products in a ranking, their top ``k`` unviewed products are among
    its first ``n + k``. Scoring only those candidates is exact and linear in the number of views.
    """
    views = filter_product_views(requests).where(utc_date("event_time") < lit(cutoff))
    interactions = materialize(
        views.groupBy("ip", "product", "aisle").agg(log1p(count("*")).alias("weight"))
        # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
        .withColumn("weight", col("weight").cast("decimal(8,4)"))
    )
    products = materialize(
        interactions.groupBy("product", "aisle")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("product")
        .agg(
            argmax("aisle", "weight").alias("aisle"),
            F.sum("weight").alias("popularity"),
        )
    )
    aisle_interactions = interactions.drop("aisle").join(
        materialize_lookup(products.select("product", "aisle")), "product"
    )

    aisle_candidates = _generate_candidates(aisle_interactions, products, ["aisle"], k)
    global_candidates = _generate_candidates(interactions, products, [], k).withColumn(
        "taste", lit(0)
    )
    score = col("taste").cast("double") * col("popularity") / col("mass")
    candidates = (
        aisle_candidates.unionByName(global_candidates)
        .groupBy("ip", "product")
        .agg(F.max(score).alias("chance"), F.max("popularity").alias("popularity"))
        .join(interactions, ["ip", "product"], "left_anti")
    )
    order_by = [desc("chance"), desc("popularity"), "product"]
    return top_per_group(candidates, ["ip"], order_by, k).select(
        "ip", "position", "product"
    )


def _generate_candidates(
    interactions: DataFrame, products: DataFrame, group_keys: Sequence[str], k: int
) -> DataFrame:
    """Return enough top products from each group an IP visited to include ``k`` unviewed ones.

    ``taste`` is the IP's total weight in the group and ``mass`` is the total across all IPs.
    """
    ranking = with_running_aggregates(
        products,
        group_keys,
        [desc("popularity"), "product"],
        sums={"rank": lit(1)},
        totals={"mass": col("popularity")},
    )
    affinities = interactions.groupBy("ip", *group_keys).agg(
        F.sum("weight").alias("taste"), (count("*") + k).alias("depth")
    )
    candidate_ranks = affinities.withColumn("rank", explode(sequence(lit(1), "depth")))
    return join_ranks(candidate_ranks, ranking, group_keys).select(
        "ip", "product", "popularity", "taste", "mass"
    )


def join_ranks(
    candidate_ranks: DataFrame, ranking: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Join on group keys and ``rank``. Hot top ranks use a small lookup; only the tail shuffles."""
    ranking = materialize(ranking)
    join_keys = [*group_keys, "rank"]
    in_head = col("rank") <= _HEAD_RANKS
    head = candidate_ranks.where(in_head).join(
        materialize_lookup(ranking.where(in_head)), join_keys
    )
    return head.union(
        candidate_ranks.where(~in_head).join(
            ranking.where(~in_head).hint("merge"), join_keys
        )
    )

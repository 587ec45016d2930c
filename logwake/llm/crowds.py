"""Partition dense clusters of similar sets, which branching cannot split, into small groups.

A dense cluster usually holds many variants of one text. Comparing each member with the centre
connects them in linear time. Only members left unconnected are then compared with all the others,
so connectivity is preserved. When there are many of those, as with pages generated from one template,
an upper bound on their overlap first prunes the candidate pairs that cannot match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from logwake.llm.shingles import as_fraction
from logwake.operators.joins import materialize_lookup
from logwake.storage import materialize_and_release_shuffles


def merge_clusters_by_centre(clusters: DataFrame) -> DataFrame:
    """Merge clusters that share a centre, typically one per tree, and key them by the centre's ID.

    A member's centrality is the total weight of the clusters it belongs to. A cluster that lacks
    the true centre is merged into the highest-ranked cluster containing its local centre.
    """
    clusters = materialize_and_release_shuffles(clusters)
    centrality = materialize_lookup(
        clusters.groupBy("doc_id").agg(F.sum("load").alias("centrality"))
    )
    most_central = F.max(struct("centrality", "doc_id")).alias("best")
    centres = materialize_lookup(
        clusters.join(centrality, "doc_id").groupBy("node").agg(most_central)
    )
    members = materialize_and_release_shuffles(
        clusters.join(centres, "node").select("best", "doc_id", "weight").distinct()
    )
    centre_mapping = (
        members.groupBy("doc_id").agg(F.max("best")["doc_id"]).toDF("own", "centre")
    )
    members = members.join(
        materialize_lookup(centre_mapping), col("best.doc_id") == col("own")
    )
    members = materialize_and_release_shuffles(
        members.select("centre", "doc_id", "weight").distinct()
    )
    cluster_weights = materialize_lookup(
        members.groupBy("centre").agg(F.sum("weight").alias("load"))
    )
    return members.join(cluster_weights, "centre")


def build_centre_groups(clusters: DataFrame, leaf_size: int) -> DataFrame:
    """Split each cluster into small comparison groups that each include its centre."""
    group_id = xxhash64(
        "centre", pmod(xxhash64("doc_id"), _block_count("load", leaf_size))
    )
    member_and_centre = explode(array("doc_id", "centre"))
    return (
        clusters.select(group_id, member_and_centre).toDF("group", "doc_id").distinct()
    )


def build_cross_component_tiles(
    clusters: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    threshold: float,
    leaf_size: int,
) -> DataFrame | None:
    """Build small tiles pairing each member outside a cluster's largest component with all others.

    The tiles cover every edge that could still connect components within a cluster. Returns None
    if every cluster is already a single component.
    """
    members = clusters.join(components, "doc_id", "left")
    members = members.withColumn("component", coalesce("component", "doc_id"))
    component_weights = members.groupBy("centre", "component").agg(
        F.sum("weight").alias("share")
    )
    split_clusters = component_weights.groupBy("centre").agg(
        F.max(struct("share", "component"))["component"].alias("largest"),
        (F.sum("share") - F.max("share")).alias("outside"),
    )
    split_clusters = materialize_lookup(split_clusters.where("outside > 0"))
    max_outside_weight = split_clusters.agg(F.max("outside")).first()[0]
    if not max_outside_weight:
        return None
    members = members.join(split_clusters, "centre").withColumn(
        "seeks", expr("component != largest")
    )
    if max_outside_weight > leaf_size:
        members = materialize_and_release_shuffles(members.drop("largest"))
        needs_pruning = col("outside") > leaf_size
        pruned_df = _prune_candidates(members.where(needs_pruning), sets, threshold)
        members = members.where(~needs_pruning).unionByName(pruned_df)

    def bucket_and_replicate(
        df: DataFrame, num_blocks: Column, num_copies: Column
    ) -> DataFrame:
        df = df.withColumn("block", pmod(xxhash64("doc_id"), num_blocks))
        return df.withColumn("copy", explode(sequence(lit(0), num_copies - 1)))

    grid_width = _block_count("load", leaf_size)
    grid_height = _block_count("outside", leaf_size)
    candidates = bucket_and_replicate(members, grid_width, grid_height).withColumn(
        "node", xxhash64("centre", "block", "copy")
    )
    probes = bucket_and_replicate(members.where("seeks"), grid_height, grid_width)
    probes = probes.withColumn("node", xxhash64("centre", "copy", "block"))
    return candidates.union(probes).select("node", "doc_id", "component").distinct()


def _prune_candidates(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep the members that could still match, and choose the smaller probe side (``seeks``).

    Every matching pair includes a member with a non-negative margin. Those members become the
    probe side if their total weight is less than that of the members outside the largest component.
    """
    members = materialize_and_release_shuffles(_with_margins(members, sets, threshold))
    max_margins = materialize_lookup(
        members.groupBy("centre").agg(F.max("margin").alias("widest"))
    )
    members = members.join(max_margins, "centre").where("margin + widest >= 0")
    meets_bound = col("margin") >= 0
    outside_weight, qualifying_weight = (
        F.sum(when(condition, col("weight")).otherwise(0))
        for condition in (col("seeks"), meets_bound)
    )
    cluster_weights = members.groupBy("centre").agg(
        F.sum("weight").alias("load"),
        least(outside_weight, qualifying_weight).alias("outside"),
        (qualifying_weight < outside_weight).alias("close_seek"),
    )
    members = members.join(
        materialize_lookup(cluster_weights.where("outside > 0")), "centre"
    )
    is_probe = when(col("close_seek"), meets_bound).otherwise(col("seeks"))
    return members.withColumn("seeks", is_probe).drop("margin", "widest", "close_seek")


def _with_margins(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Compute a ``margin`` per member such that a matching pair's margins sum to at least zero.

    Two sets sharing ``n`` shingles match at Jaccard threshold ``t`` if ``(1 + t) n`` is at least ``t``
    times their combined size. ``n`` cannot exceed the shingles either set shares with other components.
    """
    min_jaccard = as_fraction(threshold)
    shingle_key = ["centre", "shingle"]
    shingles = members.join(sets.select("doc_id", "shingles"), "doc_id")
    shingles = shingles.withColumn("size", F.size("shingles")).withColumn(
        "shingle", explode("shingles")
    )
    overlap_flags = shingles.groupBy(shingle_key).agg(
        (F.min("component") < F.max("component")).alias("several")
    )
    shared_shingles = shingles.join(
        materialize_lookup(overlap_flags.where("several").select(shingle_key)),
        shingle_key,
        "left_semi",
    )
    size = F.max("size").cast("long")
    margin = (min_jaccard.denominator + min_jaccard.numerator) * count(
        "*"
    ) - 2 * min_jaccard.numerator * size
    return shared_shingles.groupBy(
        "centre", "doc_id", "component", "weight", "seeks"
    ).agg(margin.alias("margin"))


def _block_count(weight_col: str, leaf_size: int) -> Column:
    """Return how many blocks to split a total weight into so that two blocks fit in a leaf."""
    return ceil(2 * col(weight_col) / leaf_size)

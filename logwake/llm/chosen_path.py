"""Chosen Path trees, which tend to place similar sets in the same small leaf.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each node
samples its own MinHash signature positions, ``1 / threshold`` of them on average, and routes each
member to one child per position, keyed by its token at that position. A pair at the threshold
therefore shares one child in expectation, while less similar pairs are gradually separated.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from logwake.llm.shingles import SIGNATURE_SIZE
from logwake.operators.joins import (
    materialize_lookup,
    broadcast_if_small,
    estimate_total_bytes,
)
from logwake.storage import materialize_with_metrics, materialize_and_release_shuffles

_SHINGLES_PER_MEMBER = 8192

# Assumed upper bound on the similarity of mostly unrelated documents.
_BACKGROUND_SIMILARITY = 0.15

_LEAF, _CROWD, _OPEN = range(3)


@dataclass(frozen=True)
class Forest:
    """Terminal node assignments, as rows of ``node`` and ``doc_id``. Singleton nodes are omitted.

    ``leaves`` are small nodes. ``crowds`` are dense clusters: large nodes that branching cannot
    split. Their rows also include the member's ``weight`` and the node's total weight, ``load``.
    """

    leaves: DataFrame
    crowds: DataFrame


def member_weight() -> Column:
    """Return a set's size-based weight towards the leaf size limit, so that leaves fit in memory."""
    return ceil(col("n_shingles") / _SHINGLES_PER_MEMBER).alias("weight")


def trees_for_recall(threshold: float, recall: float, depth: int) -> int:
    """Return the number of trees needed to reach ``recall`` at ``depth`` for pairs at the threshold."""
    min_branches, extra_branch_prob = divmod(1 / threshold, 1)
    collision_prob = 1.0
    for _ in range(depth):
        miss_prob = 1 - threshold * collision_prob
        collision_prob = 1 - miss_prob**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * miss_prob
        )
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


def build_forest(
    summaries: DataFrame,
    threshold: float,
    recall: float,
    leaf_size: int,
    max_depth: int,
) -> Forest:
    """Build all trees together, level by level, splitting only oversized nodes."""
    signatures = summaries.select("doc_id", member_weight(), "signature")
    num_trees = trees_for_recall(threshold, recall, max_depth)
    members = signatures.withColumn("node", explode(sequence(lit(1), lit(num_trees))))
    # Only classify a node as a dense cluster once it is deep enough to exclude unrelated documents.
    min_cluster_depth = math.log(
        max(signatures.count() / leaf_size, 1), 1 / _BACKGROUND_SIMILARITY
    )

    levels = []
    for depth in range(1, max_depth + 1):
        stop_splitting = lit(depth == max_depth)
        if depth >= min_cluster_depth:
            stop_splitting |= _mean_similarity() >= threshold**2
        members = _expand_child_nodes(members, threshold)
        level, num_open_nodes = _classify_nodes(members, leaf_size, stop_splitting)
        levels.append(level)
        if not num_open_nodes:
            break
        # Group open paths by document so that each signature is joined only once.
        paths = level.where(col("state") == _OPEN).groupBy("doc_id")
        paths = paths.agg(collect_list("node").alias("nodes"))
        members = signatures.join(materialize_lookup(paths), "doc_id").withColumn(
            "node", explode("nodes")
        )

    assignments = reduce(DataFrame.union, levels)
    return Forest(
        leaves=assignments.where(col("state") == _LEAF).select("node", "doc_id"),
        crowds=assignments.where(col("state") == _CROWD).select(
            "node", "doc_id", "weight", "load"
        ),
    )


def _expand_child_nodes(members: DataFrame, threshold: float) -> DataFrame:
    uniform_sample = pmod(xxhash64("node"), lit(1 << 20)) / (1 << 20)
    branch_ids = sequence(lit(1), floor(1 / threshold + uniform_sample))
    position = pmod(xxhash64("node", "choice"), lit(SIGNATURE_SIZE)).cast("int")
    child_id = xxhash64("node", "choice", get("signature", position))
    return members.withColumn("choice", explode(branch_ids)).withColumn(
        "node", child_id
    )


def _classify_nodes(
    members: DataFrame, leaf_size: int, stop_splitting: Column
) -> tuple[DataFrame, int]:
    """Return the members with their node's ``state``, and the number of nodes still to be split."""
    total_weight = F.sum("weight")
    state = (
        when(total_weight <= leaf_size, _LEAF)
        .when(stop_splitting, _CROWD)
        .otherwise(_OPEN)
    )
    nodes = (
        members.groupBy("node")
        .agg(when(count("*") > 1, total_weight).alias("load"), state.alias("state"))
        .where(isnotnull("load"))
    )
    nodes, metrics = materialize_with_metrics(
        nodes, bytes=estimate_total_bytes(nodes), open=count_if(col("state") == _OPEN)
    )
    level = members.select("node", "doc_id", "weight")
    level = level.join(broadcast_if_small(nodes, metrics.bytes), "node")
    return materialize_and_release_shuffles(level), metrics.open


def _mean_similarity(num_positions: int = 24) -> Column:
    """Return an aggregate estimating mean pairwise similarity from the bias of MinHash low bits."""
    bit_means = (
        avg(col("signature")[position].bitwiseAND(1))
        for position in range(num_positions)
    )
    return sum((2 * bit_mean - 1) ** 2 for bit_mean in bit_means) / num_positions

"""Graph algorithms implemented with joins and aggregations.

Node DataFrames have a ``node`` column; edge DataFrames have ``source`` and ``target``. No adjacency
lists are built, so nodes may have any degree. Each iteration is materialized to shared storage,
which truncates lineage and limits recomputation after an executor loss to one iteration.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from logwake.functions.measures import sum_or_zero
from logwake.operators.joins import (
    materialize_lookup,
    materialize_lookup_table,
    broadcast_if_small,
    estimate_total_bytes,
)
from logwake.storage import materialize, materialize_with_metrics, materialize_as_table

# A search still running after this many steps is probably traversing long chains.
_STEPS_BEFORE_SHORTCUTS = 8

# Compact this many frontiers into one DataFrame to keep query plans small in long searches.
_STEPS_PER_COMPACTION = 12


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each node's PageRank ``score`` after a fixed number of iterations.

    Scores start uniform. An edge's ``share`` is the fraction of its source's score it propagates.
    Score lost to damping or dangling nodes is redistributed evenly across all nodes.
    """
    nodes, metrics = materialize_with_metrics(nodes, size=count("*"))
    num_nodes = max(metrics.size, 1)
    # Colocate edges by target so partial aggregation does most of the work before each shuffle.
    edges = edges.select("source", "target", "share")
    edges = materialize(edges.repartitionByRange("target", "source"))
    inflow = nodes.select("node", lit(0.0).alias("inflow")).limit(0)
    score = lit(1 / num_nodes)
    for _ in range(iterations):
        contributions = (
            edges.join(inflow.withColumnRenamed("node", "source"), "source", "left")
            .groupBy("target")
            .agg(F.sum(score * col("share")) * damping)
            .toDF("node", "inflow")
        )
        contributions, metrics = materialize_with_metrics(
            contributions,
            carried=sum_or_zero("inflow"),
            bytes=estimate_total_bytes(contributions),
        )
        inflow = broadcast_if_small(contributions, metrics.bytes)
        score = zeroifnull("inflow") + (1 - metrics.carried) / num_nodes
    return nodes.join(inflow, "node", "left").select("node", score.alias("score"))


def shortest_paths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``node``, its ``depth`` from the start nodes and predecessor ``via``.

    If there are several shortest paths, the smallest predecessor is used.
    """
    edges = materialize(edges.select("source", "target"))
    visited = reduce(DataFrame.union, iter_search_frontiers(start_nodes, edges))
    depths = materialize_lookup(
        visited.groupBy("node").agg(F.min("depth").alias("depth"))
    )
    predecessors = edges.join(depths.toDF("source", "before"), "source")
    predecessors = predecessors.groupBy("target", col("before") + 1).agg(
        F.min("source")
    )
    return depths.join(
        predecessors.toDF("node", "depth", "via"), ["node", "depth"], "left"
    )


def iter_search_frontiers(
    start_nodes: DataFrame, edges: DataFrame
) -> Iterator[DataFrame]:
    """Yield the start nodes, then for each step only the nodes whose ``depth`` improved.

    A crawler can produce a chain of thousands of pages, so long searches add shortcut edges that
    double in length. Each represents a real walk, so it saves steps without underestimating depth.
    """
    weighted_edges = edges.withColumn("length", lit(1))
    updated_nodes = start_nodes.select("node", lit(0).alias("depth"))
    frontiers = []
    for step in itertools.count():
        updated_nodes, metrics = materialize_with_metrics(
            updated_nodes, bytes=estimate_total_bytes(updated_nodes)
        )
        yield updated_nodes
        if not metrics.bytes:
            return
        frontiers.append(updated_nodes)
        visited = reduce(DataFrame.union, frontiers)
        if len(frontiers) == _STEPS_PER_COMPACTION:
            frontiers = [
                visited := materialize(
                    visited.groupBy("node").agg(F.min("depth").alias("depth"))
                )
            ]
        if step == _STEPS_BEFORE_SHORTCUTS:
            shortcuts = _iter_shortcut_edges(edges, visited)
        if (
            step >= _STEPS_BEFORE_SHORTCUTS
            and (shortcut_edges := next(shortcuts, None)) is not None
        ):
            weighted_edges = weighted_edges.unionByName(shortcut_edges)
        frontier = broadcast_if_small(
            updated_nodes.toDF("source", "depth"), metrics.bytes
        )
        candidates = weighted_edges.join(frontier, "source").groupBy("target")
        candidates = candidates.agg(F.min(col("depth") + col("length")).alias("offer"))
        not_improved = (col("target") == col("node")) & (col("offer") >= col("depth"))
        updated_nodes = candidates.join(visited, not_improved, "left_anti").toDF(
            "node", "depth"
        )


def _iter_shortcut_edges(edges: DataFrame, visited: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges of length 2, 4, 8 and so on to unvisited nodes by pointer jumping.

    Up to two incoming edges are followed per node. Walks avoid immediate backtracking, so they
    keep advancing along a bidirectional chain.
    """
    remaining_edges = edges.join(visited, col("target") == col("node"), "left_anti")
    # Skip edges whose source is only reachable from their target; they cannot reach it first.
    through_edges = _with_predecessor(
        remaining_edges, _select_two_predecessors(remaining_edges)
    ).where("NOT before <=> target")
    predecessors = _select_two_predecessors(through_edges)
    walk_edges = predecessors.select(
        explode(array_distinct(array("one", "other"))), "source"
    )
    walk_edges = _with_predecessor(walk_edges.toDF("source", "target"), predecessors)
    # A jump connects the target of the ``first`` edge to the target of the ``last`` edge.
    last_edge = array("source", "target")
    first_edge = array("before", "source")
    jumps = materialize_as_table(
        walk_edges.select(last_edge.alias("last"), first_edge.alias("first"))
    )
    for doublings in range(1, jumps.count().bit_length()):
        jump_pairs = jumps.toDF("last", "middle").join(
            jumps.toDF("middle", "first"), "middle"
        )
        jumps = materialize_as_table(jump_pairs.select("last", "first"))
        endpoints = col("first")[1].alias("source"), col("last")[1].alias("target")
        yield jumps.select(*endpoints, lit(2**doublings).alias("length"))


def _select_two_predecessors(edges: DataFrame) -> DataFrame:
    """Return each node as ``source``, with its min (``one``) and max (``other``) predecessor."""
    predecessors = edges.groupBy("target").agg(F.min("source"), F.max("source"))
    return materialize_lookup(predecessors.toDF("source", "one", "other"))


def _with_predecessor(edges: DataFrame, predecessors: DataFrame) -> DataFrame:
    """Add ``before``, a predecessor of each edge's source, avoiding its target when possible."""
    predecessor = when(col("one") != col("target"), col("one")).otherwise(col("other"))
    return edges.join(predecessors, "source", "left").select(
        "source", "target", predecessor.alias("before")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by one of its members.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): every node merges into a neighbour, shrinking the graph by a constant factor,
    so even a long chain takes a logarithmic number of iterations. The highest-degree neighbour is
    preferred, so a star of any size contracts in one iteration; ties are broken by hash.
    """
    # Materialize iterations as tables. Checkpoints retain size estimates, which these joins
    # multiply until the numbers are large enough to stall the planner.
    mappings = []
    remaining_edges = _to_undirected(edges)
    while not remaining_edges.isEmpty():
        endpoints = array("source", "target")
        incident_edges = remaining_edges.withColumn("near", explode(endpoints))
        degrees = materialize_lookup(incident_edges.groupBy("near").count())
        neighbours = incident_edges.join(degrees, "near").withColumn(
            "node", explode(endpoints)
        )
        representative = F.max(
            struct("count", xxhash64("near", lit(len(mappings))), "near")
        )["near"]
        mapping = materialize_lookup_table(
            neighbours.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping)
        remaining_edges = _to_undirected(
            _relabel_nodes(
                _relabel_nodes(remaining_edges, "source", mapping), "target", mapping
            )
        )

    if not mappings:
        return remaining_edges.toDF("node", "component")
    # Later mappings are smaller, so resolve them in reverse order.
    resolved = mappings.pop()
    while mappings:
        resolved = _relabel_nodes(mappings.pop(), "component", resolved)
    return resolved


def _to_undirected(edges: DataFrame) -> DataFrame:
    source, target = col("source"), col("target")
    canonical_edges = edges.where(source != target).select(
        least(source, target).alias("source"), greatest(source, target).alias("target")
    )
    return materialize_as_table(canonical_edges.distinct())


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmapped nodes unchanged."""
    joined = df.join(mapping.toDF("_old", "_new"), col(column) == col("_old"), "left")
    return joined.withColumn(column, coalesce("_new", column)).drop("_old", "_new")

"""Groups near-duplicate documents with a chosen-path set similarity join.

Documents with identical shingle sets are deduplicated first. The ``chosen_path`` trees then route
similar sets to small nodes, where all members are compared by sketch and then verified exactly. No
step materializes all pairs in a group, and no task holds more than a few hundred sets.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    min_by,
    struct,
    to_json,
)

from logwake.llm import crowds, shingles
from logwake.llm.chosen_path import Forest, build_forest, member_weight
from logwake.llm.documents import ROW_KEY, select_keyed_texts, keep_rows_by_key
from logwake.operators.graphs import connected_components
from logwake.operators.joins import materialize_lookup
from logwake.storage import materialize_and_release_shuffles

# Larger candidate groups are merged into clusters, since each tree finds a different subset.
_SMALL_GROUP_SIZE = 4


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99,
    leaf_size: int = 256,
    max_depth: int = 16,
) -> DataFrame:
    """Return each document's ``n_shingles``, its ``component_id``, and whether it is ``kept``.

    Two documents are linked if the Jaccard similarity of their ASCII-lowercased shingles reaches
    the threshold. A component is identified by its smallest id. Text shorter than a shingle counts
    as one shingle, and text that is null or has no words is never linked.

    There are no false positives. A pair exactly at the threshold is found with probability about
    ``recall`` if it traverses all ``max_depth`` levels, and with much higher probability at the
    typical depth of two.

    Rows sharing an id are treated as one document, represented by the row with the most shingles;
    ``n_rows`` counts them. Rows with a null id are excluded.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    texts = select_keyed_texts(docs).where(isnotnull("doc_id"))
    summaries = materialize_and_release_shuffles(
        shingles.compute_minhash_signatures(texts, shingle_words)
    )
    summaries, texts = _deduplicate_by_id(summaries, texts.drop("text_key"))
    representative = F.min(struct(*ROW_KEY, "n_shingles", "signature", "sketch")).alias(
        "first"
    )
    distinct_sets = (
        summaries.where("n_shingles > 0").groupBy("set_key").agg(representative)
    )
    distinct_sets = materialize_and_release_shuffles(
        distinct_sets.select("set_key", "first.*")
    )

    forest = build_forest(distinct_sets, threshold, recall, leaf_size, max_depth)
    components = _cluster_documents(
        forest, distinct_sets, texts, shingle_words, threshold, leaf_size
    )
    set_components = distinct_sets.join(components, "doc_id", "left")
    set_components = set_components.select(
        "set_key", coalesce("component", "doc_id").alias("component")
    )
    component_id = coalesce("component", "doc_id")
    return summaries.join(set_components, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
        "n_rows",
        "text_key",
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row per :func:`find_near_duplicate_groups` component and all rows with a null id."""
    groups = materialize_and_release_shuffles(groups)
    duplicate_ids = materialize_lookup(
        groups.where("NOT kept OR n_rows > 1").select("doc_id")
    )
    unique_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    multi_row_docs = groups.where("kept AND n_rows > 1")
    if multi_row_docs.isEmpty():
        return unique_docs
    representative = min_by(struct("*"), to_json(struct("*"))).alias("row")
    return unique_docs.union(
        keep_rows_by_key(docs, multi_row_docs)
        .groupBy("doc_id")
        .agg(representative)
        .select("row.*")
    )


def _deduplicate_by_id(
    summaries: DataFrame, texts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the summary with the most shingles per id, with ``n_rows``, and the distinct texts."""
    n_rows, n_ids = summaries.agg(count("*"), count_distinct("doc_id")).first()
    if n_rows == n_ids:
        return summaries.withColumn("n_rows", lit(1).cast("long")), texts
    largest_summary = F.max(
        struct("n_shingles", "set_key", "text_key", "signature", "sketch")
    )
    deduplicated = summaries.groupBy("doc_id").agg(
        largest_summary.alias("row"), count("*").alias("n_rows")
    )
    return (
        materialize_and_release_shuffles(
            deduplicated.select("doc_id", "n_rows", "row.*")
        ),
        texts.distinct(),
    )


def _cluster_documents(
    forest: Forest,
    summaries: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    leaf_size: int,
) -> DataFrame:
    """Map each linked ``doc_id`` to the smallest id in its ``component``."""
    find_candidates = partial(
        shingles.suspect_groups, summaries=summaries, threshold=threshold
    )
    groups = find_candidates(forest.leaves.withColumn("component", col("doc_id")))
    large_groups = groups.where(col("size") > _SMALL_GROUP_SIZE).select(
        "group", "doc_id", member_weight(), "size"
    )
    clusters = crowds.merge_clusters_by_centre(forest.crowds.union(large_groups))
    groups = groups.where(col("size") <= _SMALL_GROUP_SIZE).select("group", "doc_id")

    candidates = groups.select("doc_id").union(clusters.select("doc_id"))
    candidates = keep_rows_by_key(
        texts, summaries.join(candidates, "doc_id", "left_semi")
    )
    shingle_sets = materialize_and_release_shuffles(
        shingles.compute_shingle_sets(candidates, shingle_words)
    )
    verify_candidates = partial(
        shingles.confirmed_links, sets=shingle_sets, threshold=threshold
    )

    components = _build_component_lookup(
        verify_candidates(groups.union(crowds.build_centre_groups(clusters, leaf_size)))
    )
    tiles = crowds.build_cross_component_tiles(
        clusters, components, shingle_sets, threshold, leaf_size
    )
    if tiles is None:
        return components
    return _build_component_lookup(
        verify_candidates(find_candidates(tiles)).union(components)
    )


def _build_component_lookup(edges: DataFrame) -> DataFrame:
    components = connected_components(edges)
    min_ids = materialize_lookup(
        components.groupBy("component").agg(F.min("node").alias("name"))
    )
    labelled_nodes = components.join(min_ids, "component").select("node", "name")
    return materialize_lookup(labelled_nodes.toDF("doc_id", "component"))

"""Deduplicates passages across documents using prefix-partitioned suffix trees.

The corpus suffix tree is built in partitions, as in Mansour et al., "ERA: efficient serial and
parallel suffix tree construction for very long strings" (2011):

1. Prune suffixes that cannot reach a deep node, and deduplicate spans (see ``stretches``).
2. Extend each prefix only until the suffixes that share it fit in a task's memory.
3. Build the subtrees for each task's prefixes. The maximal repeats are the internal nodes that
   are deep enough and left-diverse, meaning that their suffixes differ in the preceding word.

Words, and the path down to the minimum depth, are compared by 64-bit fingerprints.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)

from logwake.functions.measures import sum_or_zero
from logwake.llm.arrays import Ragged
from logwake.llm.documents import ROW_KEY, join_row_results
from logwake.llm.stretches import deduplicate_spans, find_shared_spans
from logwake.llm.tasks import Columns, map_groups, map_texts
from logwake.llm.words import WHITESPACE
from logwake.operators.joins import broadcast_if_small, estimate_total_bytes
from logwake.session import shuffle_partitions
from logwake.storage import materialize_with_metrics, materialize_and_release_shuffles

_REPEAT_SCHEMA = "stretch long, offset int, length int, source_id long"
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITESPACE.encode()))


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, subtree_size: int = 100_000
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller ``doc_id``.

    A passage has at least ``min_words`` words. Matching uses the original input, so a passage is
    removed even if it is also removed from the earlier document. Repeats within a document are
    kept. Every row is returned, with its deduplicated ``text``, ``n_words`` (before removal),
    ``n_removed``, and ``removed_spans`` as half-open word ranges. Whitespace between the remaining
    words is preserved, and null text becomes an empty string. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    """
    spans = collect_set(array("start", "end")).alias("spans")
    spans_by_doc = (
        find_repeated_passages(docs, min_words, subtree_size)
        .groupBy(*ROW_KEY)
        .agg(spans)
    )
    joined, result_col = join_row_results(
        docs, materialize_and_release_shuffles(spans_by_doc)
    )
    return map_texts(
        joined.withColumn(result_col, col(result_col)["spans"]),
        lambda chunk: _remove_spans_from_texts(chunk["text"], chunk[result_col]),
        "text string, n_words long, n_removed long, removed_spans array<array<long>>",
        consumed=[result_col],
    )


def find_repeated_passages(
    docs: DataFrame, min_words: int = 50, subtree_size: int = 100_000
) -> DataFrame:
    """Return the word ranges ``[start, end)`` that also occur in an earlier document, ``source_id``.

    A repeat longer than one span is returned as several overlapping ranges. ``subtree_size`` caps
    the number of suffixes per subtree and does not affect which words are covered.
    """
    occurrences = find_shared_spans(docs, min_words)
    spans = deduplicate_spans(docs, occurrences)
    # If all spans with an anchor are identical, each later suffix always has the same preceding
    # word, so only the first suffix can start a maximal repeat.
    suffix_count = when(col("forks"), size("words") - min_words + 1).otherwise(1)
    spans = spans.withColumn("suffixes", suffix_count)
    # Also keep subtrees well below the average partition size to avoid skew.
    total_suffixes = spans.agg(sum_or_zero("suffixes")).first()[0]
    capacity = min(
        subtree_size,
        max(total_suffixes // (2 * shuffle_partitions(docs.sparkSession)), 1000),
    )

    grouped, frequent_repeats = _group_by_prefix(spans, min_words, capacity)
    kernel = partial(_find_maximal_repeats, min_words=min_words)
    subtree_repeats = map_groups(
        grouped, "prefix", ["path", "rest"], kernel, _REPEAT_SCHEMA
    )
    # A span duplicated in later documents is a repeat in full, however its suffixes are partitioned.
    duplicate_spans = spans.where("copied").selectExpr(
        "stretch", "0 AS offset", "size(words) AS length", "first_id AS source_id"
    )
    repeats = materialize_and_release_shuffles(
        subtree_repeats.unionByName(frequent_repeats).unionByName(duplicate_spans)
    )
    start = col("start") + col("offset")
    return (
        occurrences.select(*ROW_KEY, "stretch", "start")
        .join(repeats, "stretch")
        .where(col("source_id") < col("doc_id"))
        .select(
            *ROW_KEY,
            start.alias("start"),
            (start + col("length")).alias("end"),
            "source_id",
        )
    )


def _group_by_prefix(
    spans: DataFrame, min_words: int, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Key each suffix by its shortest ``prefix`` whose group fits within ``capacity``.

    Return the keyed suffixes and the repeats for prefixes that still exceed the capacity at
    ``min_words`` words. Such a prefix is itself a deep node. The count aggregation has already
    found its first document, so its suffixes are never shuffled into a single group.
    """
    lengths = sorted(
        {min(3**level, min_words) for level in range(min_words.bit_length() + 1)}
    )
    suffixes = _build_suffixes(spans, lengths).withColumn(
        "prefix", lit(None).cast("long")
    )
    for length in lengths:
        prefix_col = f"prefix_{length}"
        frequent = (
            suffixes.where(isnull("prefix"))
            .groupBy(prefix_col)
            .agg(count("*").alias("count"), F.min("first_id").alias("source_id"))
            .where(col("count") > capacity)
            .drop("count")
        )
        frequent, metrics = materialize_with_metrics(
            frequent, bytes=estimate_total_bytes(frequent)
        )
        eligible_prefix = when(isnull("source_id"), col(prefix_col))
        suffixes = (
            suffixes.drop("source_id")
            .join(broadcast_if_small(frequent, metrics.bytes), prefix_col, "left")
            .withColumn("prefix", coalesce("prefix", eligible_prefix))
        )
        if not metrics.bytes:
            break
    continues_repeat = lit(False)
    if metrics.bytes:
        # Oversized nodes are not expanded further, so the next suffix must continue the repeat.
        truncated = broadcast_if_small(frequent, metrics.bytes).toDF(
            "before", "cut_off_id"
        )
        suffixes = suffixes.join(truncated, "before", "left")
        continues_repeat = isnotnull("cut_off_id")
    grouped = suffixes.where(isnotnull("prefix")).select(
        col(f"prefix_{min_words}").alias("path"),
        ((col("offset") == 0) | continues_repeat).alias("opens"),
        *("prefix", "rest", "before", "stretch", "offset", "first_id"),
    )
    frequent_repeats = suffixes.where(isnull("prefix")).select(
        "stretch", "offset", lit(min_words).alias("length"), "source_id"
    )
    return grouped, frequent_repeats if metrics.bytes else frequent_repeats.limit(0)


def _build_suffixes(spans: DataFrame, lengths: list[int]) -> DataFrame:
    """Return one row per suffix, with a prefix hash for each length and the ``rest`` of its words.

    ``before`` is the longest prefix's hash for the suffix that starts one word earlier.
    """

    def hash_prefix(start: Column, length: int) -> Column:
        return xxhash64(F.slice("words", start + 1, length))

    offset = col("offset")
    offsets = explode(sequence(lit(0), col("suffixes") - 1))
    return spans.withColumn("offset", offsets).select(
        *(hash_prefix(offset, length).alias(f"prefix_{length}") for length in lengths),
        F.slice("words", offset + lengths[-1] + 1, size("words")).alias("rest"),
        hash_prefix(greatest(offset - 1, lit(0)), lengths[-1]).alias("before"),
        *("stretch", "offset", "first_id"),
    )


def _find_maximal_repeats(leaves: pa.RecordBatch, min_words: int) -> Columns:
    """Find each leaf's deepest left-diverse ancestor whose subtree includes an earlier document."""
    first_id, prev_prefix, offset = (
        leaves[c].to_numpy() for c in ("first_id", "before", "offset")
    )
    is_boundary = leaves["opens"].to_numpy(zero_copy_only=False)
    tails = Ragged.of_arrow(leaves["rest"])
    length = np.zeros(len(tails), np.int64)
    source_id = first_id.copy()
    for depth, nodes in _iter_deep_nodes(leaves["path"].to_numpy(), tails, min_words):
        leaf_idx = nodes.values
        starts = nodes.offsets[:-1]
        left_differs = is_boundary[leaf_idx] | (
            prev_prefix[leaf_idx] != prev_prefix[leaf_idx[starts]][nodes.rows]
        )
        is_left_diverse = np.logical_or.reduceat(left_differs, starts)[nodes.rows]
        min_doc_id = np.minimum.reduceat(first_id[leaf_idx], starts)[nodes.rows]
        is_repeat = is_left_diverse & (min_doc_id < first_id[leaf_idx])
        length[leaf_idx[is_repeat]], source_id[leaf_idx[is_repeat]] = (
            depth,
            min_doc_id[is_repeat],
        )

    repeat_idx = np.flatnonzero(length)
    return {
        "stretch": leaves["stretch"].take(repeat_idx),
        "offset": offset[repeat_idx],
        "length": length[repeat_idx],
        "source_id": source_id[repeat_idx],
    }


def _iter_deep_nodes(
    path: np.ndarray, tails: Ragged, min_words: int
) -> Iterator[tuple[int, Ragged]]:
    """Yield the depth and leaf indices of the internal nodes at least ``min_words`` deep.

    The suffixes must be sorted. Adjacent suffixes with a common prefix share an edge, which ends
    in a node at the first depth where any two of them diverge.
    """
    matching_pairs = np.flatnonzero(path[:-1] == path[1:])
    step = 0
    while len(matching_pairs):
        still_matches = (
            np.minimum(tails.lengths[matching_pairs], tails.lengths[matching_pairs + 1])
            > step
        )
        left, right = (
            tails.offsets[matching_pairs[still_matches] + side] + step
            for side in (0, 1)
        )
        still_matches[still_matches.copy()] = tails.values[left] == tails.values[right]
        edge_starts = np.flatnonzero(np.diff(matching_pairs, prepend=-2) > 1)
        sizes = np.diff(edge_starts, append=len(matching_pairs)) + 1
        diverges = ~np.logical_and.reduceat(still_matches, edge_starts)
        if diverges.any():
            yield min_words + step, Ragged.ranges(
                matching_pairs[edge_starts[diverges]], sizes[diverges]
            )
        matching_pairs, step = matching_pairs[still_matches], step + 1


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> Columns:
    rows = map(
        _remove_spans, texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist()
    )
    return dict(
        zip(("text", "n_words", "n_removed", "removed_spans"), map(list, zip(*rows)))
    )


def _remove_spans(
    text: bytes, spans: list[list[int]] | None
) -> tuple[bytes, int, int, list]:
    text_bytes = np.frombuffer(text, np.uint8)
    word_starts = np.flatnonzero(np.diff(_IS_WORD_BYTE[text_bytes], prepend=False))[::2]
    if not spans:
        return text, len(word_starts), 0, []
    is_removed = np.zeros(len(word_starts), bool)
    for start, end in spans:
        is_removed[start:end] = True
    # Removing a word also removes its trailing whitespace.
    sizes = np.diff(word_starts, prepend=0, append=len(text))
    cleaned_text = text_bytes[np.repeat(np.append(True, ~is_removed), sizes)].tobytes()
    boundaries = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    return (
        cleaned_text,
        len(word_starts),
        np.count_nonzero(is_removed),
        boundaries.reshape(-1, 2).tolist(),
    )

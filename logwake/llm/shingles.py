"""Word shingling, MinHash signatures and Jaccard similarity checks in small candidate groups."""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline, xxhash64
from xxhash import xxh3_128_digest

from logwake.llm import binomial
from logwake.llm.arrays import Fingerprints, Ragged, mark_run_starts, mix64
from logwake.llm.tasks import Columns, map_groups, map_texts
from logwake.llm.words import split_words
from logwake.storage import materialize_and_release_shuffles

SIGNATURE_SIZE = 128

# Probability that the sketch comparison rejects a pair exactly at the similarity threshold.
SKETCH_FALSE_NEGATIVE_RATE = 1e-6

_PERMUTATIONS = (
    mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_LOW_BIT_OF_NIBBLES = np.uint64(0x1111111111111111)


def compute_minhash_signatures(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with the size, digest, MinHash signature and sketch of its shingle set.

    ``signature`` holds the MinHash values, and ``sketch`` packs the low four bits of each.
    """
    schema = "n_shingles long, set_key binary, signature array<int>, sketch binary"
    return map_texts(texts, partial(_compute_chunk_signatures, width=width), schema)


def compute_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with ``shingles``, the 64-bit fingerprints of its distinct shingles."""
    return map_texts(
        texts,
        lambda chunk: {"shingles": _build_shingle_sets(chunk["text"], width)},
        "shingles array<long>",
    )


def suspect_groups(
    members: DataFrame, summaries: DataFrame, threshold: float
) -> DataFrame:
    """Find near-duplicate candidates by comparing sketches pairwise within each small ``node``.

    Returns (``group``, ``doc_id``) rows rather than pairs, with groups deduplicated across nodes.
    Members of the same ``component`` are already connected and are not compared.
    """
    match_prob = threshold + (1 - threshold) / 16
    max_mismatches = next(
        count
        for count in range(SIGNATURE_SIZE + 1)
        if binomial.binomial_cdf(SIGNATURE_SIZE - count - 1, SIGNATURE_SIZE, match_prob)
        <= SKETCH_FALSE_NEGATIVE_RATE
    )
    sketches = members.join(
        summaries.select("doc_id", "n_shingles", "sketch"), "doc_id"
    )
    min_similarity = as_fraction(threshold)
    kernel = partial(
        _compare_sketches, least=min_similarity, most_differing=max_mismatches
    )
    schema = "ids array<long>, sizes array<long>"
    groups = map_groups(sketches, "node", ["n_shingles", "doc_id"], kernel, schema)
    exploded_members = inline(arrays_zip("ids", "sizes"))
    groups = groups.distinct().select(xxhash64("ids"), F.size("ids"), exploded_members)
    return materialize_and_release_shuffles(
        groups.toDF("group", "size", "doc_id", "n_shingles")
    )


def confirmed_links(groups: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Verify candidate groups using the exact Jaccard similarity of their full shingle sets.

    Returns edges from the first member of each connected component in a group to its other members.
    """
    kernel = partial(_compare_sets, least=as_fraction(threshold))
    members = groups.join(sets, "doc_id")
    return map_groups(members, "group", ["doc_id"], kernel, "source long, target long")


def as_fraction(threshold: float) -> Fraction:
    """Convert the threshold to a fraction so that comparisons at the boundary are exact."""
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    words = split_words(pc.ascii_lower(texts)).hashes()
    widths = np.minimum(words.lengths, width)
    starts = Ragged.ranges(words.offsets[:-1], words.lengths - widths + (widths > 0))
    ends = starts.values + np.repeat(widths, starts.lengths)
    shingles = starts.holding(Fingerprints(words.values).between(starts.values, ends))
    for row in shingles:
        row.sort()
    return shingles.where(mark_run_starts(shingles.values, shingles.rows))


def _compute_chunk_signatures(chunk: pa.RecordBatch, width: int) -> Columns:
    sets = _build_shingle_sets(chunk["text"], width)
    nonempty_rows = np.flatnonzero(sets.lengths)
    hashes = sets.values.astype(np.uint32)
    starts = sets.offsets[nonempty_rows]
    permuted = np.empty_like(hashes)
    signatures = np.zeros((len(sets), SIGNATURE_SIZE), np.uint32)
    for i, multiplier in enumerate(_PERMUTATIONS):
        np.multiply(hashes, multiplier, out=permuted)
        signatures[nonempty_rows, i] = np.minimum.reduceat(permuted, starts)
    nibbles = (signatures & 15).astype(np.uint8)
    return {
        "n_shingles": sets.lengths,
        "set_key": [xxh3_128_digest(row) for row in sets],
        "signature": Ragged.of_matrix(signatures.view(np.int32)),
        "sketch": [row.tobytes() for row in nibbles[:, ::2] << 4 | nibbles[:, 1::2]],
    }


def _compare_sketches(
    members: pa.RecordBatch, least: Fraction, most_differing: int
) -> Columns:
    """Group members with similar sketches within each node.

    Members must be sorted by set size. Each is compared with its successors until the size ratio
    falls below the similarity threshold ``least``.
    """
    node, size, component = (
        members[c].to_numpy() for c in ("node", "n_shingles", "component")
    )
    sketch_bytes = b"".join(members["sketch"].to_numpy(zero_copy_only=False))
    sketches = np.frombuffer(sketch_bytes, np.uint64).reshape(len(node), -1)
    roots = np.arange(len(node))
    left, right = roots[:-1].copy(), roots[1:].copy()
    while len(left):
        passes_size_filter = (
            size[left] * least.denominator >= size[right] * least.numerator
        )
        is_candidate = passes_size_filter & (node[left] == node[right])
        left = left[is_candidate]
        right = right[is_candidate]
        is_unlinked = (roots[left] != roots[right]) & (
            component[left] != component[right]
        )
        sources = left[is_unlinked]
        targets = right[is_unlinked]
        is_match = (
            _count_differing_nibbles(sketches[sources], sketches[targets])
            <= most_differing
        )
        _union_pairs(roots, sources[is_match], targets[is_match])
        has_next = right + 1 < len(node)
        left, right = left[has_next], right[has_next] + 1

    counts = np.bincount(roots)
    matched_rows = np.flatnonzero(counts[roots] > 1)
    matched_rows = matched_rows[np.argsort(roots[matched_rows], kind="stable")]
    ids = Ragged.of_lengths(
        members["doc_id"].to_numpy()[matched_rows], counts[counts > 1]
    )
    return {"ids": ids, "sizes": ids.holding(size[matched_rows])}


def _count_differing_nibbles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    bits = left ^ right
    bits |= bits >> 1
    bits |= bits >> 2
    return np.bitwise_count(bits & _LOW_BIT_OF_NIBBLES).sum(axis=1)


def _union_pairs(roots: np.ndarray, sources: np.ndarray, targets: np.ndarray) -> None:
    """Merge each pair in the union-find array ``roots`` in place, with full path compression."""
    while (roots[sources] != roots[targets]).any():
        pair_roots = roots[sources], roots[targets]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _compare_sets(members: pa.RecordBatch, least: Fraction) -> Columns:
    ids = members["doc_id"].to_numpy()
    starts = np.flatnonzero(mark_run_starts(members["group"].to_numpy()))
    roots = np.concatenate(
        [
            start
            + _find_component_roots(
                Ragged.of_arrow(members["shingles"][start:end]), least
            )
            for start, end in pairwise([*starts, len(ids)])
        ]
    )
    is_duplicate = ids[roots] != ids
    return {"source": ids[roots][is_duplicate], "target": ids[is_duplicate]}


def _find_component_roots(sets: Ragged, least: Fraction) -> np.ndarray:
    """Return the root index of each set's connected component in the Jaccard similarity graph.

    The traversal compares each visited set with all sets that are still unvisited.
    """
    encoded = pa.array(sets.values).dictionary_encode()
    sets = sets.holding(encoded.indices.to_numpy())
    rows, roots = list(sets), np.arange(len(sets))
    unvisited = roots.copy()
    unvisited_sets = sets
    frontier = []
    while len(unvisited):
        source = frontier.pop() if frontier else unvisited[0]
        in_source = np.zeros(len(encoded.dictionary), bool)
        in_source[rows[source]] = True
        intersection_sizes = unvisited_sets.holding(
            in_source[unvisited_sets.values]
        ).sums()
        union_sizes = unvisited_sets.lengths + len(rows[source]) - intersection_sizes
        is_match = (
            intersection_sizes * least.denominator >= union_sizes * least.numerator
        )
        if is_match.any():
            roots[unvisited[is_match]] = roots[source]
            frontier += unvisited[is_match & (unvisited != source)].tolist()
            unvisited = unvisited[~is_match]
            unvisited_sets = sets.take(unvisited)
    return roots

"""Detect benchmark questions in a corpus, even when numbers, names or units have been changed.

Texts are tokenized without case or punctuation into two variants. The *template* variant has a
typed placeholder for every number, name and unit; the *literal* variant has none, so a copy still
matches when its capitalization differs. N-gram windows of both are hash-joined to the benchmark's.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    flatten,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)
from xxhash import xxh3_64_intdigest

from logwake.llm.arrays import Fingerprints, Ragged, mark_run_starts, mix64
from logwake.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    text_key,
    join_row_results,
    exclude_rows_by_key,
)
from logwake.llm.tasks import Columns, map_texts
from logwake.llm.words import WordEncoder
from logwake.operators.joins import materialize_lookup
from logwake.storage import materialize_and_release_shuffles

# Numbers that are written out in English.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
)

# Units of length, mass, volume, time, speed, money and proportion. A plural s may follow.
UNITS = frozenset(
    """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch
    inches foot feet ft yard mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l milliliter
    millilitre liter litre cup pint quart gallon second sec minute min hour hr h day week month year
    mph kph $ € £ ¥ dollar cent euro yen % percent ° degree""".split()
)

# Common English sentence starters, which are not treated as names when capitalized.
SENTENCE_STARTERS = frozenset(
    """a after all an and as at before but by calculate compute each every find for from given he
    her his how i if in it let of on she since so solve suppose that the their then there these
    they this to we what when where which while who why with you""".split()
)

# Matches a number, one Chinese or Japanese character, a run of other letters, or a unit symbol.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_TOKEN_PATTERN = re.compile(
    rf"\d+(?:[.,:/]\d+)*|[{_CJK_RANGES}]|[^\W\d_{_CJK_RANGES}]+|[$€£¥%°]"
)

# A token is encoded as a hash of its text, with its type in the two lowest bits.
_WORD, _NUMBER, _NAME, _UNIT = range(4)
_KIND_BITS = 3
_PLACEHOLDERS = mix64(np.arange(4, dtype=np.uint64))

# Tasks prefilter windows against a fixed-size (8 MiB) bitmap of the benchmark's window hashes.
_FILTER_BITS = 26

# A window that occurs more often than this in the benchmark is treated as a common phrase.
_COMMON_PHRASE_THRESHOLD = 16

# Identifies one variant of one item, even when IDs are duplicated or null.
_ITEM_VARIANT_KEY = ["item", "templated"]

_WINDOW_SCHEMA = (
    "window long, place int, templated boolean, slots array<long>, n_tokens int"
)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop the documents matched by :func:`find_benchmark_matches`, preserving all columns."""
    return exclude_rows_by_key(
        docs, find_benchmark_matches(docs, benchmark, **settings)
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Return a ``contaminated`` flag and the matching ``item_ids`` for each document.

    ``reparameterised`` is true if any match changes the item's numbers, names or units.
    """
    matches = find_benchmark_matches(docs, benchmark, **settings).groupBy(*ROW_KEY)
    matches = matches.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        (F.max("changed_slots") > 0).alias("reparameterised"),
    )
    joined_df, result_col = join_row_results(
        docs.select("doc_id", "text"), materialize_lookup(matches)
    )
    return joined_df.select(
        "doc_id",
        isnotnull(result_col).alias("contaminated"),
        coalesce(col(result_col)["item_ids"], array()).alias("item_ids"),
        coalesce(col(result_col)["reparameterised"], lit(False)).alias(
            "reparameterised"
        ),
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_item_tokens: int = 5,
    min_tokens: int = 13,
    min_share: float = 0.7,
) -> DataFrame:
    """Match documents to the benchmark items (``item_id``, ``text``) they contain, with ``matched_tokens``.

    Windows with the same offset between item and document form an alignment. It is valid only if
    its substitutions are consistent: a value repeated in the item is always replaced the same way,
    and distinct names stay distinct. A match requires valid alignments to cover ``min_tokens`` of
    the item, or ``min_share`` of a shorter item. ``changed_slots`` counts the replaced values.
    An alignment must also contain a word, since slots alone match any table of numbers or list of names.

    An item shorter than a window must match in full. Null texts and items with fewer than
    ``min_item_tokens`` tokens never match. Matching depends only on the text, so null or duplicate
    document and item IDs do not affect it.
    """
    encoder = WordEncoder(_spell)
    item_kernel = partial(
        _extract_item_windows,
        speller=encoder,
        widths=range(min_item_tokens, window + 1),
    )
    item_key = struct("item_id", text_key().alias("text_key")).alias("item")
    item_windows = map_texts(
        benchmark.select(item_key, "text").distinct(), item_kernel, _WINDOW_SCHEMA
    )
    required_tokens = least(lit(min_tokens), min_share * col("n_tokens"))
    item_windows = materialize_and_release_shuffles(
        item_windows.withColumn("needed", required_tokens).drop("n_tokens")
    )
    widths = item_windows.agg(collect_set(size("slots"))).first()[0] or [window]
    bitmap_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_filter_bitmap(item_windows)
    )

    doc_kernel = partial(
        _extract_document_windows,
        speller=encoder,
        widths=widths,
        marked=bitmap_broadcast,
    )
    hits = map_texts(select_keyed_texts(docs), doc_kernel, _WINDOW_SCHEMA)
    hits = hits.withColumn("doc", struct(*ROW_KEY)).drop(*ROW_KEY, "n_tokens")
    item_windows = item_windows.withColumnsRenamed(
        {"place": "item_place", "slots": "item_slots"}
    )
    alignments = _alignments(_join_windows(hits, item_windows, min_tokens))

    covered_tokens = size(array_distinct(flatten(collect_set("tokens.place"))))
    changed_slots = size(
        F.filter("tokens", lambda token: token["asked"] != token["found"])
    )
    matched_tokens = col("matched_tokens")
    best_variant_changes = max_by("changed", struct(matched_tokens, -col("changed")))
    return (
        alignments.where(
            _has_word(col("tokens.asked"))
            & _has_consistent_substitutions(col("tokens"))
        )
        .groupBy("doc", *_ITEM_VARIANT_KEY, "needed")
        .agg(
            covered_tokens.alias("matched_tokens"),
            F.max(changed_slots).alias("changed"),
        )
        .where(matched_tokens >= col("needed"))
        .select("doc.*", "item.item_id", matched_tokens, "changed")
        .groupBy(*ROW_KEY, "item_id")
        .agg(
            F.max(matched_tokens).alias("matched_tokens"),
            best_variant_changes.alias("changed_slots"),
        )
    )


def _join_windows(
    hits: DataFrame, item_windows: DataFrame, min_tokens: int
) -> DataFrame:
    """Join document windows to identical windows of the benchmark items they could match.

    A common phrase would explode the join by pairing all its documents with all its items. If it
    cannot produce a match alone, because it is too short or has no word, it is joined only for
    candidate pairs already found through another window.
    """
    join_keys = ["window", "templated"]
    common_windows = materialize_lookup(
        item_windows.groupBy(*join_keys)
        .count()
        .where(col("count") > _COMMON_PHRASE_THRESHOLD)
    )
    if common_windows.isEmpty():
        return hits.join(materialize_lookup(item_windows), join_keys)

    # Order common windows without a word first, since they can complete a match of the others.
    is_common_wordless = isnotnull("count") & ~_has_word(col("item_slots"))
    window_spec = Window.partitionBy(*_ITEM_VARIANT_KEY).orderBy(
        is_common_wordless.desc(), desc("count"), "item_place"
    )
    # Bound the frame, since min_tokens windows always cover enough tokens for a match.
    window_spec = window_spec.rowsBetween(-min_tokens, Window.currentRow)
    positions = sequence("item_place", col("item_place") + size("item_slots") - 1)
    covered_tokens = size(
        array_distinct(flatten(collect_list(positions).over(window_spec)))
    )
    is_weak = is_common_wordless | (
        isnotnull("count") & (covered_tokens < col("needed"))
    )
    item_windows = materialize_and_release_shuffles(
        item_windows.join(common_windows, join_keys, "left")
        .withColumn("weak", is_weak)
        .drop("count")
    )

    hits = materialize_and_release_shuffles(hits)
    strong_hits = hits.join(
        materialize_lookup(item_windows.where("NOT weak")), join_keys
    )
    candidate_pairs = strong_hits.select("doc", *_ITEM_VARIANT_KEY).distinct()
    weak_windows = candidate_pairs.join(
        materialize_lookup(item_windows.where("weak")), _ITEM_VARIANT_KEY
    )
    return strong_hits.unionByName(
        weak_windows.join(hits.hint("merge"), ["doc", *join_keys])
    )


def _alignments(hits: DataFrame) -> DataFrame:
    """Collect each alignment's ``tokens`` as structs of item position, item value and document value."""

    def build_token(item_value: Column, index: Column) -> Column:
        position = col("item_place") + index
        doc_value = col("slots")[index]
        return struct(
            position.alias("place"), item_value.alias("asked"), doc_value.alias("found")
        )

    offset = (col("place") - col("item_place")).alias("distance")
    return (
        hits.withColumn("token", explode(transform("item_slots", build_token)))
        .groupBy("doc", *_ITEM_VARIANT_KEY, "needed", offset)
        .agg(collect_set("token").alias("tokens"))
    )


def _has_word(slots: Column) -> Column:
    return array_contains(slots, 0)


def _has_consistent_substitutions(tokens: Column) -> Column:
    pairs = array_distinct(transform(tokens, lambda token: token.dropFields("place")))
    name_pairs = F.filter(
        pairs, lambda pair: pair["asked"].bitwiseAND(_KIND_BITS) == _NAME
    )
    has_single_replacement = size(pairs) == size(array_distinct(pairs["asked"]))
    return has_single_replacement & (
        size(name_pairs) == size(array_distinct(name_pairs["found"]))
    )


def _build_filter_bitmap(item_windows: DataFrame) -> np.ndarray:
    bit_index = pmod("window", lit(1 << _FILTER_BITS)).cast("int")
    mask = call_function("shiftleft", lit(1), bit_index % 8)
    nonzero_bytes = (
        item_windows.groupBy(shiftright(bit_index, 3)).agg(bit_or(mask)).toArrow()
    )
    bitmap = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
    bitmap[nonzero_bytes[0].to_numpy()] = nonzero_bytes[1].to_numpy()
    return bitmap


def _spell(words: list[str]) -> Ragged:
    tokens = (
        _TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", word)) for word in words
    )
    return Ragged.of_lists(
        [list(map(_encode_token, word_tokens)) for word_tokens in tokens], np.uint64
    )


def _encode_token(token: str) -> int:
    normalized = token.casefold()
    if token[0].isdigit() or normalized in NUMBER_WORDS:
        kind = _NUMBER
    elif normalized in UNITS or normalized.removesuffix("s") in UNITS:
        kind = _UNIT
    else:
        kind = (
            _NAME
            if token[0].isupper() and normalized not in SENTENCE_STARTERS
            else _WORD
        )
    return xxh3_64_intdigest(normalized.encode()) & ~_KIND_BITS | kind


def _iter_token_variants(tokens: Ragged) -> Iterator[tuple[bool, Ragged, np.ndarray]]:
    """Yield ``(templated, symbols, slots)`` per variant. ``slots`` is zero except at placeholders."""
    kinds = tokens.values.astype(np.uint8) & _KIND_BITS
    yield False, tokens.holding(tokens.values >> 2), np.zeros(len(kinds), np.uint64)

    # Merge adjacent slots of the same type, such as "twenty five" or a first and last name.
    run_starts = np.flatnonzero(mark_run_starts(kinds, tokens.rows) | (kinds == _WORD))
    values = np.add.reduceat(tokens.values ^ kinds, run_starts)
    kinds = kinds[run_starts]
    symbols = np.where(kinds == _WORD, values, _PLACEHOLDERS[kinds])
    slots = np.where(kinds == _WORD, np.uint64(0), values | kinds)
    yield True, Ragged(symbols, np.searchsorted(run_starts, tokens.offsets)), slots


def _extract_item_windows(
    chunk: pa.RecordBatch, speller: WordEncoder, widths: Sequence[int]
) -> Columns:
    parts = []
    for templated, symbols, slots in _iter_token_variants(
        speller.of_texts(chunk["text"])
    ):
        for width in widths:
            starts = symbols.window_starts(width)
            starts = starts.values[
                np.minimum(symbols.lengths[starts.rows], widths[-1]) == width
            ]
            hashes = Fingerprints(symbols.values).between(starts, starts + width)
            parts.append(
                _build_windows(templated, symbols, slots, starts, hashes, width)
            )
    return _concat_windows(parts)


def _extract_document_windows(
    chunk: pa.RecordBatch,
    speller: WordEncoder,
    widths: Sequence[int],
    marked: Broadcast,
) -> Columns:
    parts = []
    for templated, symbols, slots in _iter_token_variants(
        speller.of_texts(chunk["text"])
    ):
        fingerprints = Fingerprints(symbols.values)
        for width in widths:
            hashes = fingerprints.sliding(width)
            bit_indices = hashes.astype(np.uint32) & ((1 << _FILTER_BITS) - 1)
            starts = np.flatnonzero(
                marked.value[bit_indices >> 3] >> (bit_indices & 7) & 1
            )
            parts.append(
                _build_windows(templated, symbols, slots, starts, hashes[starts], width)
            )
    return _concat_windows(parts)


def _build_windows(
    templated: bool,
    symbols: Ragged,
    slots: np.ndarray,
    starts: np.ndarray,
    hashes: np.ndarray,
    width: int,
) -> dict[str, np.ndarray]:
    """Build the windows at the given start indices, dropping any that cross a text boundary."""
    rows = np.searchsorted(symbols.offsets, starts, side="right") - 1
    in_bounds = starts + width <= symbols.offsets[rows + 1]
    rows, starts = rows[in_bounds], starts[in_bounds]
    return {
        "row": rows,
        "window": hashes[in_bounds],
        "place": starts - symbols.offsets[rows],
        "templated": np.full(len(rows), templated),
        "slots": slots[starts[:, None] + np.arange(width)].ravel(),
        "width": np.full(len(rows), width),
        "n_tokens": symbols.lengths[rows],
    }


def _concat_windows(parts: list[dict[str, np.ndarray]]) -> Columns:
    columns = {
        name: np.concatenate([part[name] for part in parts]) for name in parts[0]
    }
    return columns | {"slots": Ragged.of_lengths(columns["slots"], columns["width"])}

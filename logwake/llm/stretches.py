"""Filters a corpus down to the text spans that can contain a long repeated passage.

The *anchor* (minimizer) of a window of words is the minimum fingerprint of its half-windows
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). A *span* is a run of consecutive windows with
the same anchor, so every window belongs to exactly one span. Identical windows have identical
anchors, so a span whose anchor appears in no other document shares no window and is safe to prune.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnotnull, struct

from logwake.llm.arrays import Fingerprints, Ragged, mark_run_starts, sliding_minimum
from logwake.llm.documents import ROW_KEY, select_keyed_texts, join_row_results
from logwake.llm.tasks import Columns, map_texts
from logwake.llm.words import split_words
from logwake.storage import materialize_and_release_shuffles


def find_shared_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return the span occurrences whose anchor appears in more than one document.

    Each row has a ``start`` and a ``size`` in words, and the span's fingerprint in ``stretch``.
    ``forks`` is true if the anchor also occurs in a span with a different fingerprint.
    """
    texts = select_keyed_texts(docs).where(isnotnull("doc_id"))
    schema = "anchor long, stretch long, start int, size int"
    spans = materialize_and_release_shuffles(
        map_texts(texts, partial(_split_into_spans, window=window), schema)
    )
    shared_anchors = (
        spans.groupBy("anchor")
        .agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
            (F.min("stretch") < F.max("stretch")).alias("forks"),
        )
        .where("shared")
        .drop("shared")
    )
    # Materialize both sides so that adaptive query execution can split a skewed join key.
    shared_spans = spans.join(
        materialize_and_release_shuffles(shared_anchors), "anchor"
    )
    return materialize_and_release_shuffles(shared_spans.drop("anchor"))


def deduplicate_spans(docs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each distinct span with its hashed ``words`` and lowest document id, ``first_id``.

    ``copied`` is true if later documents also contain the span. A span is returned more than once
    only if its source row is duplicated in the input.
    """
    distinct_spans = occurrences.groupBy("stretch", "size", "forks").agg(
        F.min(struct(*ROW_KEY, "start")).alias("first"),
        (F.min("doc_id") < F.max("doc_id")).alias("copied"),
    )
    spans_by_doc = distinct_spans.groupBy("first.doc_id", "first.text_key").agg(
        collect_list(struct("stretch", "first.start", "size", "forks", "copied")).alias(
            "all"
        )
    )
    texts = docs.select("doc_id", "text")
    source_docs, result_col = join_row_results(
        texts, materialize_and_release_shuffles(spans_by_doc), "inner"
    )
    source_docs = source_docs.select(
        col(result_col)["doc_id"].alias("first_id"),
        col(result_col)["all"].alias("wanted"),
        "text",
    )
    schema = "stretch long, forks boolean, copied boolean, words array<long>"
    span_words = map_texts(
        source_docs, _extract_span_words, schema, consumed=["text", "wanted"]
    )
    return materialize_and_release_shuffles(span_words)


def _split_into_spans(chunk: pa.RecordBatch, window: int) -> Columns:
    words = split_words(chunk["text"]).hashes()
    fingerprints = Fingerprints(words.values)
    half_window = (window + 1) // 2
    hashes_per_window = window - half_window + 1
    windows = words.window_starts(window)
    anchors = sliding_minimum(fingerprints.sliding(half_window), hashes_per_window)[
        windows.values
    ]

    # Split runs longer than hashes_per_window, which only occur in periodic text.
    run_starts = np.flatnonzero(mark_run_starts(anchors, windows.rows))
    splits = Ragged.ranges(
        np.zeros_like(run_starts),
        -(-np.diff(run_starts, append=len(anchors)) // hashes_per_window),
    )
    first_windows = run_starts[splits.rows] + hashes_per_window * splits.values
    rows = windows.rows[first_windows]
    starts = windows.values[first_windows]
    sizes = np.diff(first_windows, append=len(anchors)) + window - 1
    return {
        "row": rows,
        "anchor": anchors[first_windows],
        "stretch": fingerprints.between(starts, starts + sizes),
        "start": starts - words.offsets[rows],
        "size": sizes,
    }


def _extract_span_words(chunk: pa.RecordBatch) -> Columns:
    words = split_words(chunk["text"]).hashes()
    spans = chunk["wanted"].flatten()
    rows = np.repeat(
        np.arange(len(words)), pc.list_value_length(chunk["wanted"]).to_numpy()
    )
    starts = words.offsets[rows] + spans.field("start").to_numpy()
    indices = Ragged.ranges(starts, spans.field("size").to_numpy())
    passthrough = {name: spans.field(name) for name in ("stretch", "forks", "copied")}
    return {
        "row": rows,
        "words": indices.holding(words.values[indices.values]),
        **passthrough,
    }

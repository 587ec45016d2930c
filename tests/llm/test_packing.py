"""Tests for sequence packing against a reference best-fit algorithm and direct tokenizer output."""

import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logwake.llm.packing import (
    OpenBins,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from logwake.llm.queries import CORPUS_TOKENIZER, load_corpus_encoder
from logwake.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.logs import make_df, sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def encoder(spark):
    return load_corpus_encoder(spark)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(CORPUS_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_uses_best_fit_bin_and_closes_fullest_bin_first(lengths, max_open_bins):
    bins, loads = OpenBins(20, max_open_bins), []
    for length in lengths:
        load = max((load for load in loads if load + length <= 20), default=0)
        if load or (len(loads) == max_open_bins and length < 20):
            loads.remove(load or max(loads))
        loads += [load + length] * (load + length < 20)
        assert bins.place(length)[1] == load
        assert bins.open == len(loads) <= max_open_bins


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text("aΣ's.1 \n\x1c\xa0\N{COMBINING ACUTE ACCENT}"), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    actual = [ids.tolist() for ids in encoder.encode_all(pa.array(texts))]
    assert actual == list(map(plain_ids, texts))


def test_sequences_contain_all_documents_split_only_at_capacity(
    spark, encoder, plain_ids
):
    rows = [(n, "the " * n) for n in (1, 30, 62, 63, 64, 127)] + [
        (0, generate_text(0, 30_000)),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_documents(
        with_clashing_columns(make_documents_df(spark, rows)), encoder, 1, capacity=64
    )
    sequence_rows = collect_sorted_rows(
        assemble_sequences(packed_df).select("sequence_id", "ids")
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4") for sequence_id, ids in sequence_rows
    }
    assert max(map(len, sequences.values())) == 64
    actual = [
        (
            doc_id,
            piece,
            start,
            sequences[sequence_id][offset : offset + length].tolist(),
        )
        for doc_id, piece, start, length, _, sequence_id, offset in collect_sorted_rows(
            packed_df
        )
    ]
    tokenized_docs = [(doc_id, [*plain_ids(text), 1]) for doc_id, text in rows]
    assert sort_rows(actual) == sort_rows(
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )


def test_parallel_packing_is_contiguous_efficient_and_order_independent(spark):
    rng = random.Random(8)
    rows = [
        (n, min(4096, math.ceil(rng.lognormvariate(6.5, 1)))) for n in range(30_000)
    ]
    pieces_df = make_df(spark, rows, "doc_id bigint, length bigint")
    packed_rows = collect_sorted_rows(pack_pieces(pieces_df, len(rows)))
    sequence_lengths = collections.Counter()
    for _, length, sequence_id, offset in sorted(packed_rows, key=lambda row: row[3]):
        assert offset == sequence_lengths[sequence_id] <= 4096 - length
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= 1.002 * sequence_lengths.total() / 4096
    assert (
        collect_sorted_rows(pack_pieces(pieces_df.repartition(5), len(rows)))
        == packed_rows
    )


def test_empty_input_returns_no_rows(spark, encoder):
    assert (
        collect_sorted_rows(
            assemble_sequences(pack_documents(make_documents_df(spark, []), encoder, 1))
        )
        == []
    )

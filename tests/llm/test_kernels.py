"""Tests for the array, word and probability helpers against pure-Python references."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from logwake.llm import binomial, tasks
from logwake.llm.arrays import Fingerprints, Ragged, mix64, sliding_minimum
from logwake.llm.words import WordEncoder, split_words
from tests.llm.corpus import words_of

TEXTS = st.lists(st.text("ab \t\n\x0b\x0c\r\x1c\x85\xa0é"), min_size=1)


@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    actual = [words.vocabulary.take(codes).to_pylist() for codes in words.codes]
    assert actual == list(map(words_of, texts))


@pytest.mark.parametrize("memory", [0, 1 << 20])
def test_word_encoder_output_is_identical_with_and_without_cache(monkeypatch, memory):
    monkeypatch.setattr("logwake.llm.words._MEMO_BYTES", memory)
    monkeypatch.setattr("logwake.llm.words._WORDS_AT_ONCE", 2)
    encoder = WordEncoder(
        lambda words: Ragged.of_lists([w.strip("-").encode() for w in words], int)
    )
    for texts in (["ab c", "", "- ab"], [" c  d ab"], [""]):
        decoded = [
            bytes(row.tolist()).decode() for row in encoder.of_texts(pa.array(texts))
        ]
        assert decoded == [text.replace(" ", "").replace("-", "") for text in texts]


@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 12))
def test_sliding_windows_match_python_slices(values, width):
    slices = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    array = np.array(values, np.uint64)
    assert sliding_minimum(array, width).tolist() == list(map(min, slices))
    fingerprints = Fingerprints(mix64(array)).sliding(width).tolist()
    assert (
        len(set(fingerprints))
        == len(set(slices))
        == len(set(zip(fingerprints, slices, strict=True)))
    )


def test_groups_are_never_split_across_batches(monkeypatch):
    monkeypatch.setattr(tasks, "_GROUP_BATCH_ROWS", 2)
    batches = (
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2, 3, 4], [4])
    )
    regrouped = [
        batch["key"].to_pylist() for batch in tasks._rebatch_by_group(batches, "key")
    ]
    assert regrouped == [[1, 1, 1], [2, 2, 3], [4, 4]]


@pytest.mark.parametrize(
    ("successes", "trials"), [(0, 0), (0, 59), (3, 200), (40, 900), (9, 9)]
)
def test_binomial_cdf_matches_exact_fractions(successes, trials):
    probability = Fraction(1, 20)
    terms = (
        math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in range(successes + 1)
    )
    assert binomial.binomial_cdf(successes, trials, 0.05) == pytest.approx(
        float(sum(terms)), rel=1e-9
    )


def test_binomial_helpers_handle_zero_failures_and_a_billion_trials():
    assert binomial.clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )
    assert binomial.binomial_cdf(5 * 10**7, 10**9, 0.05) == pytest.approx(0.5, abs=1e-3)

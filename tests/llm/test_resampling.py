"""Check importance weights against unhashed n-gram models, and sampling against expected rates."""

import collections
import itertools
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logwake.llm.resampling import gumbel_top_k, resample
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.logs import collect_sorted_rows


def test_weights_match_unigram_and_bigram_likelihood_ratios(spark):
    def extract_ngrams(text):
        tokens = text.lower().replace("!", " !").split()
        return [*tokens, *itertools.pairwise(tokens)]

    texts = ["the cat sat", "The cat! the cat!", "buy now! buy"]
    num_buckets = 5003
    raw_counts = collections.Counter(
        ngram for text in texts for ngram in extract_ngrams(text)
    )
    target_counts = collections.Counter(extract_ngrams(texts[0]) * 40)

    def compute_log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    target_df = make_documents_df(spark, [(None, texts[0])] * 40)
    result_df = resample(
        make_documents_df(spark, enumerate(texts)), target_df, 1, buckets=num_buckets
    )
    expected = [sum(map(compute_log_ratio, extract_ngrams(text))) for text in texts]
    weights = [
        weight
        for _, weight in collect_sorted_rows(result_df.select("doc_id", "log_weight"))
    ]
    assert weights == pytest.approx(expected)


def test_samples_unseen_documents_matching_target_distribution(spark):
    rows = [
        (n, generate_text(n, 80, "abc" if n % 4 == 0 else "bcd")) for n in range(200)
    ]
    target_df = make_documents_df(
        spark, [(n, generate_text(-n, 80, "abc")) for n in range(1, 100)]
    )
    sampled_df = (
        resample(make_documents_df(spark, rows), target_df, 50, buckets=4096)
        .where("kept")
        .select("doc_id")
    )
    assert collect_sorted_rows(sampled_df) == [(n,) for n in range(0, 200, 4)]


def test_sampling_rate_is_proportional_to_weight(spark):
    log_weight_col = (col("id") % 2 * math.log(3)).alias("log_weight")
    id_cols = (col("id").alias(name) for name in ("doc_id", "text_key"))
    weights_df = spark.range(200_000).select(*id_cols, log_weight_col)

    def sample_doc_ids(df, seed):
        return {
            row[0]
            for row in collect_sorted_rows(gumbel_top_k(df, 4000, seed).where("kept"))
        }

    sampled_ids = sample_doc_ids(weights_df, 1)
    assert len(sampled_ids) == 4000
    assert sum(doc_id % 2 for doc_id in sampled_ids) == pytest.approx(3000, abs=110)
    assert (
        sample_doc_ids(weights_df.repartition(5), 1)
        == sampled_ids
        != sample_doc_ids(weights_df, 2)
    )


def test_ranks_all_edge_case_rows_and_never_samples_rows_without_words(spark):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 60_000))]
    result_df = resample(
        with_clashing_columns(make_documents_df(spark, rows)),
        make_documents_df(spark, []),
        100,
    )
    ranks = collect_sorted_rows(
        result_df.select("rank", "kept", F.round("log_weight", 6))
    )
    assert ranks[:-3] == [(rank, True, 0) for rank in range(1, len(rows) - 2)]
    assert ranks[-3:] == [
        (rank, False, None) for rank in range(len(rows) - 2, len(rows) + 1)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            resample(make_documents_df(spark, []), make_documents_df(spark, []), 5)
        )
        == []
    )

"""Tests for quality counts against a pure-Python reference and calibrated cutoffs on held-out data."""

import collections
import random

import pytest

from logwake.llm.quality_rules import apply_cutoffs, calibrate, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.logs import make_df, sort_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
SCORES_SCHEMA = (
    "doc_id bigint, text_key bigint, stratum string, base_failed boolean, score double"
)
RULE = {"rule": "score"}


def brute_force(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = collections.Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    word_chars = "".join(words)
    num_symbols = sum(map(word_chars.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    return (
        len(words),
        len(word_chars),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_counts_match_reference_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaab#é  \n\r", k=rng.randint(0, 400))) for _ in range(60)
    ]
    texts += [generate_text(1, 49), generate_text(1, 50), generate_text("long", 50_000)]
    texts += [
        f"{generate_text(2, 25)} {generate_text(3, num_unique_words)} {generate_text(2, 25)}"
        for num_unique_words in (49, 50)
    ]
    rows = [(*row, None) for row in [*enumerate(texts), *EDGE_CASE_ROWS]]
    docs_df = with_clashing_columns(make_documents_df(spark, rows, ", lang string"))
    quality_df = evaluate_quality(
        docs_df, make_df(spark, [(None, 1), (1, None)], LABELS_SCHEMA)
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = sort_rows((doc_id, *brute_force(text)) for doc_id, text, _ in rows)
    assert collect_sorted_rows(quality_df.select("doc_id", *metric_columns)) == expected
    assert quality_df.where("kept = base_failed").isEmpty()


def test_each_stratum_meets_false_rejection_bound_on_held_out_documents(spark):
    rng = random.Random(2)
    stratum_means = {"plain": 0, "noisy": 3, None: 1}
    cases = [(stratum, n % 2) for stratum in stratum_means for n in range(8000)]
    rows = [
        (
            n,
            rng.getrandbits(62),
            stratum,
            False,
            rng.gauss(stratum_means[stratum] + 3 * (not is_good), 1),
        )
        for n, (stratum, is_good) in enumerate(cases)
    ]
    scores_df = make_df(spark, rows, SCORES_SCHEMA)
    labels_df = make_df(
        spark,
        [(n, is_good) for n, (_, is_good) in enumerate(cases) if n % 4 < 2],
        LABELS_SCHEMA,
    )
    calibration_df = calibrate(scores_df, labels_df, 0.05, rules=RULE)
    assert all(
        bound <= 0.05
        for [bound] in collect_sorted_rows(
            calibration_df.select("false_rejection_bound")
        )
    )

    holdout_df = apply_cutoffs(scores_df, calibration_df, RULE).where("doc_id % 4 >= 2")
    outcomes_df = holdout_df.selectExpr(
        "stratum", "doc_id % 2 AS good", "int(NOT kept) AS lost"
    )
    for _, is_good, rejection_rate in collect_sorted_rows(
        outcomes_df.groupBy("stratum", "good").avg("lost")
    ):
        assert rejection_rate <= 0.05 if is_good else rejection_rate >= 0.45


@pytest.mark.parametrize(
    ("sizes", "copies", "vouched"),
    [((59,), 1, [True]), ((58,), 3, [False]), ((71, 72), 1, [False, True])],
)
def test_cutoff_requires_minimum_sample_size_that_grows_with_strata(
    spark, sizes, copies, vouched
):
    # With zero false rejections, the binomial test passes once 0.95 ** n <= 0.05 / number of strata.
    samples = [(3 * n + 1, str(size)) for size in sizes for n in range(size)] * copies
    scores_df = make_df(
        spark,
        [(n, *sample, False, 0.0) for n, sample in enumerate(samples)],
        SCORES_SCHEMA,
    )
    labels_df = make_df(
        spark, [(n, 1) for n in range(len(samples))] * copies, LABELS_SCHEMA
    )
    cutoff_rows = collect_sorted_rows(
        calibrate(scores_df, labels_df, rules=RULE).select("stratum", "cutoffs")
    )
    assert [cutoffs is not None for _, cutoffs in cutoff_rows] == vouched


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [], ", lang string")
    assert (
        collect_sorted_rows(
            evaluate_quality(docs_df, make_df(spark, [], LABELS_SCHEMA))
        )
        == []
    )

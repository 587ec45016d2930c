"""Quality filters with cutoffs calibrated to bound the false rejection rate in every stratum.

Calibration follows Angelopoulos et al., "Learn then test" (2021). One third of the labelled
documents is used to fit a grid of cutoffs, ordered from lenient to strict. The rest form a holdout
set, on which each stratum tests the cutoffs in order until one fails an exact binomial test.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    avg,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    size,
    stddev_pop,
    when,
    xxhash64,
)

from logwake.llm import binomial
from logwake.llm.arrays import Fingerprints, Ragged, mix64
from logwake.llm.tasks import Batches, Columns, map_batches, map_texts
from logwake.llm.words import split_words
from logwake.operators.joins import materialize_lookup
from logwake.storage import materialize_and_release_shuffles

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule is a SQL expression over the text counts. Higher scores indicate lower quality.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "non_letters": "n_non_letters / word_chars",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "long_words": "ln(word_chars / n_words)",
    "short_words": "ln(n_words / word_chars)",
    "short_lines": "n_lines / n_words",
}

# Candidate rejection thresholds, in standard deviations above the mean score of good documents.
THRESHOLD_GRID = tuple(2 ** (step / 4) for step in range(32, -1, -1))

# Standard deviation floor for scores that are nearly constant across good documents.
_MIN_STDDEV = 0.01

_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}]",
}
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_CALIBRATION_SCHEMA = (
    "stratum string, n_good long, n_good_rejected long, n_bad long, n_bad_rejected long, "
    "false_rejection_bound double, cutoffs array<struct<rule: string, cutoff: double>>"
)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Compute text counts, calibrate the rules on labelled rows, and apply them to all rows."""
    counts = materialize_and_release_shuffles(compute_text_counts(docs, stratum))
    calibration = calibrate(counts, labels, max_false_rejection, confidence, rules)
    return apply_cutoffs(counts, calibration, rules)


def compute_text_counts(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return the ``stratum`` and the counts used by the rules for every row, regardless of its id.

    Blank lines are ignored. ``n_repeat_words`` counts words covered by a trigram that occurs more
    than once in the text. ``base_failed`` flags text that is too short (including null or empty
    text) or consists mostly of such repeats. Null is treated as its own stratum.
    """
    texts = docs.select(
        "doc_id",
        col(stratum).cast("string").alias("stratum"),
        xxhash64("text").alias("text_key"),
        "text",
    )
    counts = map_texts(
        texts,
        _compute_chunk_counts,
        ", ".join(f"{name} long" for name in _COUNT_COLUMNS),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return counts.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def calibrate(
    counts: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Return the calibrated ``cutoffs`` and holdout metrics for each labelled stratum.

    With the given confidence, simultaneously across strata, the combined rules reject at most
    ``max_false_rejection`` of the good documents that pass the base filter. This uses
    fixed-sequence testing of thresholds with a Bonferroni correction across strata. The selected
    threshold maximizes bad minus good rejections among those that pass. Cutoffs are null if there
    are too few labels for any threshold to pass.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0). Examples are deduplicated by text, and a
    text is good if any of its labels is positive. Null labels are ignored.
    """
    scores = [expr(score).cast("double").alias(rule) for rule, score in rules.items()]
    doc_labels = labels.where(isnotnull("quality")).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max("quality") > 0).alias("good"))
    examples = materialize_and_release_shuffles(
        counts.where("NOT base_failed")
        .select("doc_id", "stratum", "text_key", *scores)
        .join(doc_labels, "doc_id")
        .groupBy("stratum", "text_key")
        .agg(*(F.max(name).alias(name) for name in ["good", *rules]))
    )
    in_holdout = pmod("text_key", lit(3)) > 0
    scales = _compute_score_stats(
        examples.where(~in_holdout & col("good")), list(rules)
    )
    rejection_counts = materialize_and_release_shuffles(
        _count_rejections(examples.where(in_holdout), scales)
    )
    alpha = (1 - confidence) / max(rejection_counts.count(), 1)
    kernel = partial(
        _select_thresholds, scales=scales, risk=max_false_rejection, error=alpha
    )
    return map_batches(rejection_counts, kernel, _CALIBRATION_SCHEMA)


def apply_cutoffs(
    counts: DataFrame, calibration: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Add ``failed_rules``, and set ``kept`` for rows that pass the base filter and all rules.

    Only the base filter applies to strata without cutoffs.
    """
    cutoffs = materialize_lookup(
        calibration.select(col("stratum").alias("calibrated"), "cutoffs")
    )
    joined = counts.join(cutoffs, col("stratum").eqNullSafe(col("calibrated")), "left")
    cutoff_map = map_from_entries("cutoffs")
    failed = (
        when(expr(score) > cutoff_map[rule], rule) for rule, score in rules.items()
    )
    failed = when(col("base_failed"), array()).otherwise(array_compact(array(*failed)))
    return (
        joined.withColumn("failed_rules", failed)
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("calibrated", "cutoffs", "text_key")
    )


def _compute_score_stats(
    good_docs: DataFrame, rules: list[str]
) -> dict[str, tuple[float, float]]:
    """Return the mean and standard deviation of each rule's score."""
    stats = good_docs.agg(
        *(array(avg(rule), stddev_pop(rule)) for rule in rules)
    ).first()
    return {
        rule: (round(mean or 0, 9), round(max(stddev or 0, _MIN_STDDEV), 9))
        for rule, (mean, stddev) in zip(rules, stats)
    }


def _count_rejections(
    holdout: DataFrame, scales: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Count good and bad documents per stratum, in total and rejected at each threshold."""
    z_scores = [(col(rule) - mean) / stddev for rule, (mean, stddev) in scales.items()]
    holdout = holdout.select(
        "stratum", "good", array_max(array(*z_scores)).alias("excess")
    )
    aggregates = []
    for label, has_label in (("good", col("good")), ("bad", ~col("good"))):
        rejections = (
            count_if(has_label & (col("excess") > threshold))
            for threshold in THRESHOLD_GRID
        )
        aggregates += [
            count_if(has_label).alias(f"n_{label}"),
            array(*rejections).alias(label),
        ]
    return holdout.groupBy("stratum").agg(*aggregates)


def _select_thresholds(
    batches: Batches,
    scales: Mapping[str, tuple[float, float]],
    risk: float,
    error: float,
) -> Iterator[Columns]:
    for batch in batches:
        rows = []
        for counts in batch.to_pylist():
            best_index = _find_best_threshold_index(
                counts["good"], counts["n_good"], counts["bad"], risk, error
            )
            result = dict(
                n_good_rejected=0,
                n_bad_rejected=0,
                false_rejection_bound=0,
                cutoffs=None,
            )
            if best_index is not None:
                n_good_rejected = counts["good"][best_index]
                result = dict(
                    n_good_rejected=n_good_rejected,
                    n_bad_rejected=counts["bad"][best_index],
                    false_rejection_bound=binomial.clopper_pearson_upper_bound(
                        n_good_rejected, counts["n_good"], error
                    ),
                    cutoffs=[
                        (rule, mean + THRESHOLD_GRID[best_index] * stddev)
                        for rule, (mean, stddev) in scales.items()
                    ],
                )
            rows.append(counts | result)
        yield {name: [row[name] for row in rows] for name in rows[0]}


def _find_best_threshold_index(
    good_rejections: list[int],
    n_good: int,
    bad_rejections: list[int],
    risk: float,
    error: float,
) -> int | None:
    """Return the index of the passing threshold that maximizes bad minus good rejections, if any.

    Ties resolve to the middle candidate, which leaves a margin on both sides.
    """
    gains = []
    for n_good_rejected, n_bad_rejected in zip(good_rejections, bad_rejections):
        if binomial.binomial_cdf(n_good_rejected, n_good, risk) > error:
            break
        gains.append(n_bad_rejected - n_good_rejected)
    best_indices = [i for i, gain in enumerate(gains) if gain == max(gains)]
    return best_indices[len(best_indices) // 2] if best_indices else None


def _compute_chunk_counts(chunk: pa.RecordBatch) -> Columns:
    words = split_words(chunk["text"])
    char_counts = {"word_chars": pc.utf8_length(words.vocabulary)}
    for name, pattern in _CHARACTER_CLASSES.items():
        char_counts[name] = pc.count_substring_regex(words.vocabulary, pattern)
    texts = chunk["text"].cast(pa.large_binary()).to_pylist()
    lines_by_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        **{
            name: words.spread(counts.to_numpy()).sums()
            for name, counts in char_counts.items()
        },
        "n_words": words.codes.lengths,
        "n_lines": list(map(len, lines_by_doc)),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
        "n_repeat_words": _count_repeated_words(words.codes),
    }


def _count_repeated_words(codes: Ragged, width: int = 3) -> np.ndarray:
    starts = codes.window_starts(width)
    ngram_hashes = Fingerprints(mix64(codes.values.astype(np.uint64))).sliding(width)[
        starts.values
    ]
    ngram_hashes += starts.rows.astype(np.uint64)
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = starts.values[order[np.concatenate([duplicates, duplicates + 1])]]
    is_repeated = np.zeros(len(codes.values), bool)
    is_repeated[repeat_starts[:, None] + np.arange(width)] = True
    return codes.holding(is_repeated).sums()

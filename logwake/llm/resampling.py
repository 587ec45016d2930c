"""Select documents that resemble a target corpus using importance resampling (DSIR).

Follows Xie et al., "Data selection for language models via importance resampling" (2023). The
target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top ``k`` samples ``k`` documents without replacement, in proportion to their
weights.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnotnull,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from logwake.llm.arrays import Fingerprints, Ragged
from logwake.llm.documents import select_keyed_texts
from logwake.llm.tasks import Columns, aggregate_text_counts, map_texts
from logwake.llm.words import WordEncoder
from logwake.operators.ranking import with_global_rank
from logwake.storage import materialize_and_release_shuffles

# A token is a run of word characters or a run of punctuation.
_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")


def resample(
    docs: DataFrame, target: DataFrame, k: int, seed: int = 0, buckets: int = 1 << 16
) -> DataFrame:
    """Return each row's ``log_weight``, sampling ``rank``, and a ``kept`` flag for the top ``k``.

    Both models are fitted on all rows of their table. An empty target gives equal weights and a
    uniform sample. Texts that are null or have no tokens get a null weight, rank last and are never
    selected. Exact duplicate rows get consecutive ranks.
    """
    log_ratios = compute_log_ratios(
        count_ngrams(target, buckets), count_ngrams(docs, buckets)
    )
    return gumbel_top_k(compute_importance_weights(docs, log_ratios), k, seed)


def count_ngrams(texts: DataFrame, buckets: int) -> np.ndarray:
    """Count the unigrams and bigrams in the ``text`` column by hash bucket."""
    kernel = partial(_accumulate_ngram_counts, speller=WordEncoder(_spell))
    return aggregate_text_counts(texts.select("text"), kernel, (buckets,))


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log of the target-to-raw probability ratio for each bucket.

    The target corpus is smaller, so its distribution is smoothed towards the raw model. This limits
    the penalty for n-grams that are missing from the target only because of data sparsity.
    """
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_target = target_counts + len(raw_probs) * raw_probs
    return np.log(smoothed_target / smoothed_target.sum() / raw_probs)


def compute_importance_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Compute ``n_tokens`` and ``log_weight`` per row. Rows without tokens get a null weight."""
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(ratios)
    kernel = partial(
        _compute_chunk_weights, speller=WordEncoder(_spell), ratios=broadcast_ratios
    )
    return map_texts(
        select_keyed_texts(docs), kernel, "n_tokens long, log_weight double"
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Rank the output of :func:`compute_importance_weights` using Gumbel top-k sampling.

    For a given seed, a smaller ``k`` selects a subset of the rows selected by a larger one.
    """
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text_key"), 12)
    noise = -log(-log((hash_bits + 0.5) / 2**52))
    scored = materialize_and_release_shuffles(
        weights.withColumn("score", col("log_weight") + noise)
    )
    ranked = with_global_rank(scored, [desc_nulls_last("score"), "doc_id", "text_key"])
    is_selected = (col("rank") <= k) & isnotnull("score")
    return ranked.withColumn("kept", is_selected).drop("text_key")


def _spell(words: list[str]) -> Ragged:
    tokens_by_word = (_TOKEN_PATTERN.findall(word.lower()) for word in words)
    hashes = [
        [xxh3_64_intdigest(token.encode()) for token in tokens]
        for tokens in tokens_by_word
    ]
    return Ragged.of_lists(hashes, np.uint64)


def _hash_ngrams(tokens: Ragged, buckets: int) -> Iterator[Ragged]:
    """Yield the hash bucket indices of each text's unigrams, then those of its bigrams."""
    starts = tokens.window_starts(2)
    for ngrams in (
        tokens,
        starts.holding(Fingerprints(tokens.values).sliding(2)[starts.values]),
    ):
        yield ngrams.holding(
            ((ngrams.values >> 32) * np.uint64(buckets) >> 32).view(np.int64)
        )


def _accumulate_ngram_counts(
    chunk: pa.RecordBatch, counts: np.ndarray, speller: WordEncoder
) -> None:
    for ngrams in _hash_ngrams(speller.of_texts(chunk["text"]), len(counts)):
        counts += np.bincount(ngrams.values, minlength=len(counts))


def _compute_chunk_weights(
    chunk: pa.RecordBatch, speller: WordEncoder, ratios: Broadcast
) -> Columns:
    tokens = speller.of_texts(chunk["text"])
    ngrams_by_order = _hash_ngrams(tokens, len(ratios.value))
    weights = sum(
        ngrams.holding(ratios.value[ngrams.values]).sums() for ngrams in ngrams_by_order
    )
    return {
        "n_tokens": tokens.lengths,
        "log_weight": pa.array(weights, mask=tokens.lengths == 0),
    }

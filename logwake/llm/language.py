"""Bayesian language identification from text, declared language tags and URL hosts.

The posterior of a language is proportional to the product of:

- the likelihood of the text under a naive Bayes model of byte trigrams;
- the likelihood of the declared tag, based on how often texts in that language have that tag;
- a hierarchical prior over the corpus, domain suffix, domain and host, with each level smoothed
  towards its parent.

All three are learned from the corpus. The last two use leave-one-out counts of the text model's
predictions (votes), so unreliable tags get little weight and no row reinforces its own prediction.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    exp,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from logwake.llm.arrays import Ragged
from logwake.llm.documents import ROW_KEY, text_key, join_row_results
from logwake.llm.tasks import Columns, aggregate_text_counts, map_texts
from logwake.llm.words import split_words
from logwake.operators.joins import materialize_lookup
from logwake.storage import materialize_and_release_shuffles

# The tag for text that fits no known language better than a uniform baseline.
UNDETERMINED = "und"

_BUCKET_BITS = 15
_SMOOTHING = 0.05

# Limiting the tags counted per pass keeps each task's count matrix within 64 MiB.
_TAGS_PER_PASS = 256

# Trigrams overlap, so each byte would otherwise count as evidence three times.
_OVERLAP = 3

# Prior probability that a declared tag is correct, before updating on corpus counts.
_TAG_TRUST = 0.9

_HOST_LEVELS = ("suffix", "domain", "host")
_EVIDENCE_COLUMNS = ("declared", *_HOST_LEVELS)

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*[^/?#:.])"
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)$"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?content\s*=\s*["']?([\w-]+)""",
)
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed trigrams per language. The last row is ``UNDETERMINED``."""

    languages: list[str]
    log_probabilities: np.ndarray


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Return each ``page_id`` with the language evidence from its ``url`` and ``html``."""
    host = _extract_first_match(lower(trim("url")), _HOST_PATTERN)
    return pages.select(
        "page_id",
        _primary_language_subtag(
            coalesce(
                *(
                    _extract_first_match(col("html"), pattern)
                    for pattern in _LANG_DECLARATION_PATTERNS
                )
            )
        ),
        *_host_level_columns(host),
        regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
    )


def extract_document_evidence(docs: DataFrame) -> DataFrame:
    """Return evidence by ``ROW_KEY``, using ``lang`` as the declared tag and ``source`` as host."""
    host_columns = _host_level_columns(lower("source"))
    key = text_key().alias("text_key")
    return docs.select(
        "doc_id", key, _primary_language_subtag(col("lang")), *host_columns, "text"
    )


def filter_by_language(docs: DataFrame, **settings: object) -> DataFrame:
    """Return the documents kept by :func:`identify_languages`, with the predicted ``lang``."""
    predictions = identify_languages(extract_document_evidence(docs), **settings)
    changes = predictions.where("NOT kept OR NOT language <=> declared").groupBy(
        *ROW_KEY
    )
    changes = changes.agg(F.max(struct("kept", "language")).alias("best"))
    joined, result_column = join_row_results(docs, materialize_lookup(changes))
    prediction = col(result_column)["best"]
    language = coalesce(prediction["language"], _primary_language_subtag(col("lang")))
    return (
        joined.where(isnull(result_column) | prediction["kept"])
        .withColumn("lang", language)
        .drop(result_column)
    )


def identify_languages(
    evidence: DataFrame,
    model: TextModel | None = None,
    accepted: Sequence[str] | None = None,
    min_confidence: float = 0.65,
    strength: float = 10.0,
) -> DataFrame:
    """Replace each row's text with its most likely ``language`` and the ``confidence``.

    A row is ``kept`` if it contains a letter, reaches ``min_confidence`` and its language is in
    ``accepted`` (all known languages by default). ``text_language`` is the text-only prediction,
    or null for text without letters. Null evidence is ignored, and ties go to the more frequently
    declared language. ``strength`` is the prior's pseudo-count relative to the rows of the next
    level. If no model is given, one is fitted on the input. If no row declares a language, all
    rows are labelled "und" and only those without letters are rejected.
    """
    model = model or fit_text_model(evidence)
    broadcast_model = evidence.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    kernel = partial(_score_languages, model=broadcast_model)
    scored = materialize_and_release_shuffles(
        map_texts(evidence, kernel, "likelihoods array<float>, vote int")
    )

    vote_counts = (
        scored.where(isnotnull("vote")).groupBy(*_EVIDENCE_COLUMNS, "vote").count()
    )
    vote_counts = materialize_and_release_shuffles(vote_counts)
    enriched = scored
    for key in _EVIDENCE_COLUMNS:
        enriched = enriched.join(
            materialize_lookup(_aggregate_votes_by(vote_counts, key)), key, "left"
        )
        enriched = enriched.withColumn(f"{key}_votes", map_from_entries(f"{key}_votes"))
    corpus_votes, tagged_votes = _count_corpus_votes(vote_counts, len(model.languages))

    def log_posterior(log_likelihood: Column, language_index: Column) -> Column:
        tag_likelihood = _tag_likelihood(
            language_index, model.languages, tagged_votes, strength
        )
        return (
            log_likelihood
            + log(tag_likelihood)
            + log(_prior(language_index, corpus_votes, strength))
        )

    language_tags = lit(model.languages)
    max_score = col("best")
    enriched = enriched.withColumn("scores", transform("likelihoods", log_posterior))
    enriched = enriched.withColumn("best", array_max("scores"))
    normalizer = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    predictions = enriched.select(
        *(name for name in scored.columns if name not in ("likelihoods", "vote")),
        get(language_tags, "vote").alias("text_language"),
        get(language_tags, array_position("scores", max_score).cast("int") - 1).alias(
            "language"
        ),
        (1 / normalizer).alias("confidence"),
    )
    known_languages = model.languages[:-1] or [UNDETERMINED]
    is_accepted = col("language").isin(
        list(known_languages if accepted is None else accepted)
    )
    is_confident = isnotnull("text_language") & (col("confidence") >= min_confidence)
    return predictions.withColumn("kept", is_accepted & is_confident)


def fit_text_model(evidence: DataFrame) -> TextModel:
    """Fit a trigram model on all texts with a ``declared`` tag. The model uses 128 KiB per tag."""
    tag_counts = (
        evidence.where(col("declared") != UNDETERMINED).groupBy("declared").count()
    )
    languages = [
        row[0]
        for row in sorted(tag_counts.collect(), key=lambda row: (-row[1], row[0]))
    ]
    log_probabilities = np.empty((len(languages) + 1, 1 << _BUCKET_BITS), np.float32)
    for start in range(0, len(languages), _TAGS_PER_PASS):
        tag_batch = languages[start : start + _TAGS_PER_PASS]
        examples = evidence.where(col("declared").isin(tag_batch)).select(
            "declared", "text"
        )
        shape = (len(tag_batch), 1 << _BUCKET_BITS)
        counts = aggregate_text_counts(
            examples, partial(_accumulate_trigram_counts, languages=tag_batch), shape
        )
        log_probabilities[start : start + len(tag_batch)] = _smoothed_log_probs(counts)
    log_probabilities[-1] = _smoothed_log_probs(np.zeros(1 << _BUCKET_BITS))
    return TextModel([*languages, UNDETERMINED], log_probabilities)


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    probabilities = counts + _SMOOTHING
    probabilities /= probabilities.sum(axis=-1, keepdims=True)
    # Mix in a uniform distribution so no unseen trigram can rule out a language at any corpus size.
    return np.log(0.99 * probabilities + 0.01 / probabilities.shape[-1])


def _extract_first_match(text: Column, pattern: str) -> Column:
    return get(regexp_extract_all(text, lit(pattern)), 0)


def _primary_language_subtag(tag: Column) -> Column:
    """Extract the primary language subtag, such as ``en`` from ``en-GB``."""
    return _extract_first_match(lower(tag), r"^\s*([a-z]{2,3})(?![a-z])").alias(
        "declared"
    )


def _host_level_columns(host: Column) -> list[Column]:
    suffix = _extract_first_match(host, rf"\.({_SUFFIX_PATTERN})")
    domain = _extract_first_match(host, rf"([^.]+\.{_SUFFIX_PATTERN})")
    return [suffix.alias("suffix"), domain.alias("domain"), host.alias("host")]


def _aggregate_votes_by(vote_counts: DataFrame, key: str) -> DataFrame:
    votes = (
        vote_counts.where(isnotnull(key))
        .groupBy(key, "vote")
        .agg(F.sum("count").alias("count"))
    )
    return votes.groupBy(key).agg(
        collect_list(struct("vote", "count")).alias(f"{key}_votes"),
        F.sum("count").alias(f"{key}_total"),
    )


def _count_corpus_votes(
    vote_counts: DataFrame, languages: int
) -> tuple[list[float], list[float]]:
    """Count votes per language across all rows and across rows with a declared tag."""
    corpus_votes = [0.0] * languages
    tagged_votes = [0.0] * languages
    tagged_count = when(isnotnull("declared"), col("count")).otherwise(0)
    for vote, n_rows, n_tagged in (
        vote_counts.groupBy("vote").agg(F.sum("count"), F.sum(tagged_count)).collect()
    ):
        corpus_votes[vote], tagged_votes[vote] = float(n_rows), float(n_tagged)
    return corpus_votes, tagged_votes


def _own_vote(language_index: Column) -> Column:
    return col("vote").eqNullSafe(language_index).cast("int")


def _prior(
    language_index: Column, corpus_votes: list[float], strength: float
) -> Column:
    """Compute the prior. Each host level excludes the next one's rows to avoid double counting."""
    votes = [
        zeroifnull(col(f"{level}_votes")[language_index]) for level in _HOST_LEVELS
    ]
    totals = [zeroifnull(f"{level}_total") for level in _HOST_LEVELS]
    votes.append(_own_vote(language_index))
    totals.append(isnotnull("vote").cast("int"))
    prior = (lit(corpus_votes)[language_index] - votes[-1] + 1) / (
        sum(corpus_votes) - totals[-1] + len(corpus_votes)
    )
    for level in range(len(_HOST_LEVELS)):
        level_votes = greatest(votes[level] - votes[level + 1], lit(0))
        level_total = greatest(totals[level] - totals[level + 1], lit(0))
        prior = (level_votes + strength * prior) / (level_total + strength)
    return prior


def _tag_likelihood(
    language_index: Column,
    languages: list[str],
    tagged_votes: list[float],
    strength: float,
) -> Column:
    matches_tag = lit(languages)[language_index] == col("declared")
    tag_prior = when(matches_tag, _TAG_TRUST).otherwise(
        (1 - _TAG_TRUST) / len(languages)
    )
    own_vote = _own_vote(language_index)
    observed_votes = zeroifnull(col("declared_votes")[language_index]) - own_vote
    likelihood = (observed_votes + strength * tag_prior) / (
        lit(tagged_votes)[language_index] - own_vote + strength
    )
    return when(isnull("declared"), 1.0).otherwise(likelihood)


def _hash_trigrams(vocabulary: pa.Array) -> Ragged:
    """Hash the byte trigrams of each word's letters, lowercased and space-padded on both sides."""
    letters = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\p{L}\p{M}]+", ""
    )
    padded = pc.binary_join_element_wise(" ", letters.cast(pa.string()), " ", "")
    utf8_bytes = np.frombuffer(padded.buffers()[2], np.uint8).astype(np.uint32)
    starts = Ragged.of_lengths(
        utf8_bytes, pc.binary_length(padded).to_numpy()
    ).window_starts(3)
    trigrams = (utf8_bytes[:-2] << 16 | utf8_bytes[1:-1] << 8 | utf8_bytes[2:])[
        starts.values
    ]
    return starts.holding(trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS))


def _accumulate_trigram_counts(
    chunk: pa.RecordBatch, counts: np.ndarray, languages: list[str]
) -> None:
    for tag in chunk["declared"].unique():
        words = split_words(chunk["text"].filter(pc.equal(chunk["declared"], tag)))
        trigrams = _hash_trigrams(words.vocabulary)
        word_counts = np.bincount(words.codes.values, minlength=len(trigrams))
        np.add.at(
            counts[languages.index(tag.as_py())],
            trigrams.values,
            word_counts[trigrams.rows],
        )


def _score_languages(chunk: pa.RecordBatch, model: Broadcast) -> Columns:
    words = split_words(chunk["text"])
    trigrams = _hash_trigrams(words.vocabulary)
    scores_by_language = (
        trigrams.holding(log_probs[trigrams.values]).sums() for log_probs in model.value
    )
    scores = (
        np.column_stack(
            [words.spread(word_scores).sums() for word_scores in scores_by_language]
        )
        / _OVERLAP
    )
    scores -= scores.max(axis=1, keepdims=True)
    no_letters = words.spread(trigrams.lengths).sums() == 0
    return {
        "likelihoods": Ragged.of_matrix(scores.astype(np.float32)),
        "vote": pa.array(scores.argmax(axis=1), mask=no_letters),
    }

"""Detects each file's license from its text, falling back to the nearest directory's license.

Each line, paragraph and full text is encoded as a sparse TF-IDF vector over hashed words and
compared with the templates by cosine similarity, so a notice is found anywhere in a file.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from logwake.llm.arrays import Ragged, mark_run_starts
from logwake.llm.license_templates import RESERVED, TEMPLATES, LicenseTemplate
from logwake.llm.tasks import Columns, aggregate_text_counts, map_texts
from logwake.llm.words import WordEncoder
from logwake.operators.joins import materialize_lookup
from logwake.storage import materialize_and_release_shuffles

# The label for a license file that matches no template.
UNKNOWN = "unknown"

_TERM_BITS = 18
_TERM_PATTERN = re.compile(r"[^\W\d_]+|\d+")
_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying|copyright)(-[\w-]*(\.\d+)*)?(\.(txt|md|rst))?$"
)
_MATCH_COLUMNS = ("license", "category", "similarity")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return ``license``, ``category`` and evidence for each (``doc_id``, ``path``, ``text``) row.

    A file's own notice takes precedence. Otherwise the license is ``inherited`` from the license
    file, such as ``LICENSE`` or ``COPYING``, in the nearest enclosing directory; ``declared_in`` is
    that file's path. License files in the same directory are ranked by similarity, then by path. An
    unmatched license file is labelled "unknown" and still overrides those in parent directories.
    Without a notice or license file, the license fields are null. Files with a null path are
    excluded from inheritance in both directions.
    """
    return inherit_directory_licenses(
        materialize_and_release_shuffles(
            detect_file_licenses(files, templates, min_similarity)
        )
    )


def detect_file_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return each row's best template match, if any of its passages reaches ``min_similarity``.

    Document frequencies are computed over all files. A license grant takes precedence over a bare
    "all rights reserved" notice, and ties go to the earlier template. Null text has no license.
    """
    encoder = WordEncoder(_spell)
    shape = ((1 << _TERM_BITS) + 1,)
    counts = aggregate_text_counts(
        files.select("text"),
        partial(_accumulate_document_frequencies, speller=encoder),
        shape,
    )
    idf = 1 + np.log((counts[-1] + 1) / (counts[:-1] + 1))
    matcher = files.sparkSession.sparkContext.broadcast(
        _TemplateMatcher(templates, idf, min_similarity)
    )
    kernel = partial(_match_licenses, speller=encoder, matcher=matcher)
    schema = "license string, category string, similarity double"
    return map_texts(files.select("doc_id", "path", "text"), kernel, schema)


def inherit_directory_licenses(detections: DataFrame) -> DataFrame:
    """Fill null licenses in :func:`detect_file_licenses` output from the nearest license file."""
    parts = F.filter(split("path", r"[/\\]"), lambda part: ~part.isin("", "."))
    is_license_file = try_element_at(parts, lit(-1)).rlike(_LICENSE_FILE_PATTERN)
    fallback = when(is_license_file, UNKNOWN)
    files = detections.withColumns(
        {
            "directory": F.slice(parts, 1, greatest(size(parts) - 1, lit(0))),
            "license": coalesce("license", fallback),
            "category": coalesce("category", fallback),
        }
    )
    file_match = struct(
        (-zeroifnull("similarity")).alias("order"), "path", *_MATCH_COLUMNS
    )
    directory_licenses = (
        files.where(is_license_file).groupBy("directory").agg(F.min(file_match))
    )
    nearest_licenses = (
        files.select("directory")
        .distinct()
        .withColumn("ancestor", explode(_ancestor_directories(col("directory"))))
        .join(
            materialize_lookup(directory_licenses.toDF("ancestor", "above")), "ancestor"
        )
        .groupBy("directory")
        .agg(max_by("above", size("ancestor")).alias("above"))
    )
    resolved_match = when(isnotnull("license"), file_match).otherwise(col("above"))
    return files.join(materialize_lookup(nearest_licenses), "directory", "left").select(
        "doc_id",
        "path",
        *(resolved_match[name].alias(name) for name in _MATCH_COLUMNS),
        (isnull("license") & isnotnull("above")).alias("inherited"),
        resolved_match["path"].alias("declared_in"),
    )


def _ancestor_directories(directory: Column) -> Column:
    """Return a directory and all its ancestors, including the root."""
    depths = sequence(lit(0), array_size(directory))
    return transform(depths, lambda depth: F.slice(directory, 1, depth))


class _TemplateMatcher:
    """Matches passages against a term-by-template matrix of L2-normalized TF-IDF vectors."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        idf: np.ndarray,
        min_similarity: float,
    ):
        self.templates = list(templates)
        self._rarity = idf
        self._least = min_similarity
        terms, weights = self._vectors(
            _spell([template.text for template in templates])
        )
        required, _ = _count_terms(
            _spell([template.required for template in templates])
        )
        vocabulary = np.union1d(terms.values, required.values)
        self._row_of_term = np.full(len(idf), -1, np.int32)
        self._row_of_term[vocabulary] = np.arange(len(vocabulary))
        self._weights, self._required = np.zeros(
            (2, len(vocabulary), len(templates)), np.float32
        )
        self._weights[self._row_of_term[terms.values], terms.rows] = weights
        self._required[self._row_of_term[required.values], required.rows] = 1

    def matches(self, passages: Ragged) -> Iterator[tuple[int, int, float]]:
        """Yield the passage index, template index and cosine similarity of each match."""
        terms, weights = self._vectors(passages)
        rows = self._row_of_term[terms.values]
        shared_rows = terms.holding(rows).where(rows >= 0)
        shared_weights = terms.holding(weights).where(rows >= 0)
        # Cosine similarity is bounded by the passage's norm over terms shared with the templates.
        candidates = np.flatnonzero(
            shared_weights.holding(shared_weights.values**2).sums() >= self._least**2
        )
        required_counts = self._required.sum(axis=0)
        for passage, term_rows, term_weights in zip(
            candidates, shared_rows.take(candidates), shared_weights.take(candidates)
        ):
            similarities = (term_weights @ self._weights[term_rows]).round(6)
            has_required_terms = (
                self._required[term_rows].sum(axis=0) == required_counts
            )
            for template in np.flatnonzero(
                has_required_terms & (similarities >= self._least)
            ):
                yield passage, template, similarities[template]

    def _vectors(self, passages: Ragged) -> tuple[Ragged, np.ndarray]:
        terms, counts = _count_terms(passages)
        weights = (1 + np.log(counts)) * self._rarity[terms.values]
        return terms, weights / np.repeat(
            np.sqrt(terms.holding(weights**2).sums()), terms.lengths
        )


def _spell(words: list[str]) -> Ragged:
    terms = (
        _TERM_PATTERN.findall(word.lower().replace("licenc", "licens"))
        for word in words
    )
    shift = 64 - _TERM_BITS
    buckets = [
        [xxh3_64_intdigest(term.encode()) >> shift for term in word_terms]
        for word_terms in terms
    ]
    return Ragged.of_lists(buckets, np.int32)


def _count_terms(passages: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each passage's distinct terms and their frequencies."""
    packed_keys = np.sort(passages.rows << _TERM_BITS | passages.values)
    is_run_start = mark_run_starts(packed_keys)
    distinct_terms = passages.holding(packed_keys & ((1 << _TERM_BITS) - 1)).where(
        is_run_start
    )
    return distinct_terms, np.diff(
        np.flatnonzero(is_run_start), append=len(packed_keys)
    )


def _accumulate_document_frequencies(
    chunk: pa.RecordBatch, counts: np.ndarray, speller: WordEncoder
) -> None:
    """Add document frequencies to ``counts``, whose last element holds the total file count."""
    terms, _ = _count_terms(speller.of_texts(chunk["text"]))
    counts += np.bincount(terms.values, minlength=len(counts))
    counts[-1] += chunk.num_rows


def _match_licenses(
    chunk: pa.RecordBatch, speller: WordEncoder, matcher: Broadcast
) -> Columns:
    raw_lines = pc.split_pattern(chunk["text"], "\n")
    lines = speller.of_texts(raw_lines.flatten())
    files = Ragged.of_lengths(lines.lengths, raw_lines.value_lengths().to_numpy())
    # A line without words, such as a blank line or an empty comment, ends a paragraph.
    paragraph_offsets = np.union1d(files.offsets, np.flatnonzero(lines.lengths == 0))

    templates, matches = matcher.value.templates, []
    for line_offsets in (np.arange(len(lines) + 1), paragraph_offsets, files.offsets):
        passages = Ragged(lines.values, lines.offsets[line_offsets])
        for passage, template, similarity in matcher.value.matches(passages):
            grants_rights = templates[template].category != RESERVED
            matches.append(
                (
                    grants_rights,
                    similarity,
                    -template,
                    files.rows[line_offsets[passage]],
                )
            )
    best_matches = [(None, None, None)] * len(files)
    for _, similarity, template, file in sorted(matches):
        best_matches[file] = (
            templates[-template].license,
            templates[-template].category,
            similarity,
        )
    return dict(zip(_MATCH_COLUMNS, map(list, zip(*best_matches))))

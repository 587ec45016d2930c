"""Splits texts into dictionary-encoded words, so Python code runs once per distinct word."""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from logwake.llm.arrays import Ragged

WHITESPACE = " \t\n\x0b\x0c\r"

_MEMO_BYTES = 16 << 20

# Encode in small batches: words and their encodings use ten times the memory as Python objects.
_WORDS_AT_ONCE = 4000

BEFORE_SPACED_WORD = re.compile(r"(?= \S)")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: each text is a row of ``codes`` that index into ``vocabulary``."""

    vocabulary: pa.Array
    codes: Ragged

    def spread(self, word_values: np.ndarray) -> Ragged:
        """Replace each word with its value from an array aligned with the vocabulary."""
        return self.codes.holding(word_values[self.codes.values])

    def hashes(self) -> Ragged:
        """Replace each word with its 64-bit hash."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return self.spread(
            np.fromiter(
                map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
            )
        )


Splitter = Callable[[pa.Array], Words]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    return _dictionary_encode_words(pc.ascii_split_whitespace(texts))


def split_keeping_spaces(texts: pa.Array) -> Words:
    """Split texts before each space that precedes a word, preserving every character."""
    word_lists = map(BEFORE_SPACED_WORD.split, texts.to_pylist())
    return _dictionary_encode_words(pa.array(word_lists, pa.list_(pa.string())))


def _dictionary_encode_words(word_lists: pa.ListArray) -> Words:
    encoded = word_lists.flatten().dictionary_encode()
    codes = Ragged.of_lengths(
        encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy()
    )
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_code = pc.index(encoded.dictionary, "").as_py()
    return Words(
        encoded.dictionary,
        codes if empty_code < 0 else codes.where(codes.values != empty_code),
    )


class WordEncoder:
    """Encodes each word as a few integers, such as token ids, independently of its context.

    Each worker caches the encodings across tasks, up to a fixed memory limit.
    """

    def __init__(
        self, encode_fn: Callable[[list[str]], Ragged], splitter: Splitter = split_words
    ):
        self._spell, self._split = encode_fn, splitter
        self._identity = uuid.uuid4()

    def of_texts(self, texts: pa.Array) -> Ragged:
        """Return one row per text, containing the concatenated encodings of its words."""
        words = self._split(texts)
        encodings = _get_encoding_cache(self._identity).spellings_of(
            words.vocabulary, self._spell
        )
        encoded_words = Ragged.of_arrow(encodings).take(words.codes.values)
        return Ragged(encoded_words.values, encoded_words.offsets[words.codes.offsets])


class _EncodingCache:
    """LRU cache of each ``word``, its encoding (``spelling``) and its last access (``turn``)."""

    def __init__(self):
        self._known: pa.RecordBatch | None = None
        self._turn = 0

    def spellings_of(
        self, words: pa.Array, encode_fn: Callable[[list[str]], Ragged]
    ) -> pa.ListArray:
        """Return the encodings of the given distinct words, computing only the cache misses."""
        self._turn += 1
        indices = np.full(len(words), -1) if self._known is None else self._find(words)
        misses = np.flatnonzero(indices < 0)
        self._learn(words.take(misses), encode_fn)
        indices[misses] = np.arange(len(self._known) - len(misses), len(self._known))
        encodings = self._known["spelling"].take(indices)
        if len(misses) and self._known.nbytes > _MEMO_BYTES:
            # Evict the least recently used third of the cache.
            last_used = self._known["turn"].to_numpy()
            self._known = self._known.filter(
                last_used > np.quantile(last_used, 1 / 3, method="lower")
            )
        return encodings

    def _find(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, or -1 for a miss, and mark hits as recently used.

        The hash table is built on ``words`` because it is the smaller side.
        """
        query_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        last_used = np.where(
            query_indices >= 0, self._turn, self._known["turn"].to_numpy()
        )
        self._known = self._known.set_column(2, "turn", pa.array(last_used))
        hits = np.flatnonzero(query_indices >= 0)
        indices = np.full(len(words), -1)
        indices[query_indices[hits]] = hits
        return indices

    def _learn(self, words: pa.Array, encode_fn: Callable[[list[str]], Ragged]) -> None:
        starts = range(0, max(len(words), 1), _WORDS_AT_ONCE)
        batches = (
            encode_fn(words[start : start + _WORDS_AT_ONCE].to_pylist())
            for start in starts
        )
        encodings = pa.concat_arrays(
            [pa.ListArray.from_arrays(b.offsets, b.values) for b in batches]
        )
        last_used = np.full(len(words), self._turn, np.int32)
        entries = pa.record_batch(
            {"word": words, "spelling": encodings, "turn": last_used}
        )
        self._known = (
            entries
            if self._known is None
            else pa.concat_batches([self._known, entries])
        )


@lru_cache(maxsize=1)
def _get_encoding_cache(speller: uuid.UUID) -> _EncodingCache:
    """Return this worker's cache for an encoder id. Switching encoders resets the cache."""
    return _EncodingCache()

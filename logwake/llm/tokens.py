"""Loads pretrained tokenizers in the ``tokenizers`` library format for use in Spark tasks."""

import os
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from logwake.llm.arrays import Ragged
from logwake.llm.words import (
    BEFORE_SPACED_WORD,
    WordEncoder,
    split_keeping_spaces,
    split_words,
)

_WORDS_PER_CALL = 200


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(directory) / name)


class Encoder:
    """A tokenizer whose file is read once and broadcast, so executors need no local copy.

    ``by_word`` encodes each distinct word once, which produces the same ids several times faster.
    Enable it only if the tokenizer discards whitespace and never looks across it or, with
    ``keeps_spaces``, starts a new token at every space that precedes a word. With
    ``plain_specials``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by_word: bool = False,
        keeps_spaces: bool = False,
        plain_specials: bool = False,
    ):
        self._definition = spark.sparkContext.broadcast(Path(path).read_bytes())
        self._keeps_spaces = keeps_spaces
        self._plain_specials = plain_specials
        splitter = split_keeping_spaces if keeps_spaces else split_words
        self._speller = WordEncoder(self._encode_words, splitter) if by_word else None

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, built once per task and released when the task ends."""
        tokenizer = Tokenizer.from_buffer(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    @cached_property
    def _id_type(self) -> np.dtype:
        return np.min_scalar_type(self.tokenizer.get_vocab_size())

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "tokenizer"
        }

    def encode(self, text: str) -> list[int]:
        """Return the token ids of one text, without adding special tokens."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_all(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without adding special tokens."""
        if self._speller:
            return self._speller.of_texts(texts)
        return Ragged.of_lists(
            [self.encode(text) for text in texts.to_pylist()], np.uint32
        )

    def _encode_words(self, words: list[str]) -> Ragged:
        """Encode words in small concatenated batches, then map tokens back to words by offset."""
        words = words if self._keeps_spaces else [f" {word}" for word in words]
        word_starts = list(accumulate(map(len, words), initial=0))
        # A word with no leading space would merge with the previous word, so it starts a new batch.
        batch_starts = [
            index
            for index, leading_space in enumerate(map(BEFORE_SPACED_WORD.match, words))
            if not leading_space or index % _WORDS_PER_CALL == 0
        ]
        ids, token_starts = [], []
        for batch_start, batch_end in pairwise([*batch_starts, len(words)]):
            text, base_offset = (
                "".join(words[batch_start:batch_end]),
                word_starts[batch_start],
            )
            encoded = self.tokenizer.encode(text, add_special_tokens=False)
            ids += encoded.ids
            token_starts += [base_offset + start for start, _ in encoded.offsets]
        return Ragged(
            np.array(ids, self._id_type), np.searchsorted(token_starts, word_starts)
        )

"""NumPy utilities for vectorized operations on batches of short sequences."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa

# The odd constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype: type) -> Self:
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), list(map(len, rows))
        )

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> Self:
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def of_arrow(cls, lists: pa.ListArray) -> Self:
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Build rows of consecutive integers with the given starts and lengths."""
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        values = np.repeat(starts - offsets[:-1], lengths)
        values += np.arange(offsets[-1])
        return cls(values, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def take(self, rows: np.ndarray) -> "Ragged":
        indices = Ragged.ranges(self.offsets[rows], self.lengths[rows])
        return indices.holding(self.values[indices.values])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        """Return the sum of each row, using a 64-bit accumulator."""
        totals = np.zeros(
            len(self), np.float64 if self.values.dtype.kind == "f" else np.int64
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def window_starts(self, width: int) -> "Ragged":
        """Return, per row, the start index in ``values`` of each full window of size ``width``."""
        return Ragged.ranges(self.offsets[:-1], np.maximum(self.lengths - width + 1, 0))


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= np.uint64(_MIX_FIRST)
    values ^= values >> 27
    values *= np.uint64(_MIX_SECOND)
    values ^= values >> 31
    return values


class Fingerprints:
    """Karp-Rabin fingerprints for arbitrary slices of a sequence of 64-bit hashes."""

    def __init__(self, hashes: np.ndarray):
        powers = np.full(len(hashes), _GOLDEN, np.uint64).cumprod()
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers, out=self._sums[1:])
        self._inverses = np.full(
            len(hashes), pow(_GOLDEN, -1, 1 << 64), np.uint64
        ).cumprod()

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def sliding(self, width: int) -> np.ndarray:
        """Return the fingerprint of each full sliding window of size ``width``."""
        sums = self._sums[width:] - self._sums[:-width]
        return mix64(sums * self._inverses[: len(sums)])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each full sliding window of size ``width``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values

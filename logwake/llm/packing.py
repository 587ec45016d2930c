"""Pack documents into training sequences using bounded-space online best-fit bin packing.

The algorithm follows Csirik and Johnson, "Bounded space on-line bin packing: best is better than
first" (2001). Token ids are serialized as 4-byte little-endian integers, so a data loader can
memory-map them directly.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from logwake.llm.arrays import Ragged
from logwake.llm.tasks import Batches, Columns, map_batches, map_texts
from logwake.llm.tokens import Encoder

# A sequence id stores the stream id in its high bits and a per-stream counter in its low bits.
_STREAM_SHIFT = 36


class OpenBins:
    """Best-fit bin packer that keeps at most ``limit`` bins open.

    A bitmask indexes free space: bit ``n`` is set while some open bin has exactly ``n`` free slots.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._rooms = 0
        self._by_room: dict[int, list[int]] = defaultdict(list)
        self.open = 0
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fitting bin and return the bin id and the item's offset.

        If no open bin fits, open a new one, closing the fullest bin if the limit requires it.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit {self._capacity}."
            )
        if fit_mask := self._rooms >> length:
            free_space = length + _lowest_set_bit_index(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self.open == self._limit and length < self._capacity:
                self._take(_lowest_set_bit_index(self._rooms))
            free_space, bin_id = self._capacity, self.opened
            self.opened += 1
        if free_space > length:
            self._by_room[free_space - length].append(bin_id)
            self._rooms |= 1 << (free_space - length)
            self.open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_id = self._by_room[free_space].pop()
        if not self._by_room[free_space]:
            self._rooms ^= 1 << free_space
        self.open -= 1
        return bin_id


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    eos_id: int,
    capacity: int = 4096,
    open_bins: int = 512,
) -> DataFrame:
    """Tokenize documents with :func:`tokenize_into_pieces`, then pack with :func:`pack_pieces`."""
    pieces = tokenize_into_pieces(docs, encoder, eos_id, capacity)
    return pack_pieces(pieces, docs.count(), capacity, open_bins)


def tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, eos_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``. Null or empty
    text yields only ``eos_id``. Rows with a null or duplicate ``doc_id`` are included.
    """

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        encoded = encoder.encode_all(chunk["text"])
        ids = np.insert(encoded.values.astype("<u4"), encoded.offsets[1:], eos_id)
        doc_lengths = encoded.lengths + 1
        pieces = Ragged.ranges(np.zeros_like(doc_lengths), -(-doc_lengths // capacity))
        starts = pieces.values * capacity
        lengths = np.minimum(doc_lengths[pieces.rows] - starts, capacity)
        return {
            "row": pieces.rows,
            "piece": pieces.values,
            "start": starts,
            "length": lengths,
            "ids": [piece.tobytes() for piece in Ragged.of_lengths(ids, lengths)],
        }

    schema = "piece int, start long, length long, ids binary"
    return map_texts(docs.select("doc_id", "text"), tokenize_chunk, schema)


def pack_pieces(
    pieces: DataFrame,
    expected_pieces: int,
    capacity: int = 4096,
    open_bins: int = 512,
    stream_size: int = 10_000,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, preserving other columns.

    Pieces are hash-partitioned into streams of about ``stream_size`` rows, so ``expected_pieces``
    can be an estimate. Each stream is packed in a single pass by its own :class:`OpenBins`. A
    stream is processed in buckets of about ``2 * open_bins`` pieces, longest first, so short pieces
    fill the gaps before those bins close. Ties are broken on all columns, which makes the result
    deterministic.
    """
    if open_bins < 1:
        raise ValueError("At least one bin must be open.")
    pieces = pieces.drop("sequence_id", "offset")
    n_streams = max(1, math.ceil(expected_pieces / stream_size))
    n_buckets = max(1, round(expected_pieces / n_streams / (2 * open_bins)))
    row_hash = xxhash64("*")
    # Until packing, sequence_id holds the stream id and offset holds the bucket id.
    bucketed = pieces.select(
        "*",
        pmod(row_hash, lit(n_streams)).cast("int").alias("sequence_id"),
        pmod(shiftright(row_hash, 32), lit(n_buckets)).alias("offset"),
    )
    sorted_pieces = bucketed.repartitionById(
        n_streams, "sequence_id"
    ).sortWithinPartitions(
        "offset", desc("length"), *(bucketed[i] for i in range(len(pieces.columns)))
    )

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        bins = OpenBins(capacity, open_bins)
        for batch in batches:
            positions = np.array(
                [bins.place(length) for length in batch["length"].to_pylist()]
            )
            id_prefix = (
                batch["sequence_id"].to_numpy().astype(np.int64) << _STREAM_SHIFT
            )
            columns = dict(zip(batch.column_names, batch.columns))
            yield columns | {
                "sequence_id": id_prefix + positions[:, 0],
                "offset": positions[:, 1],
            }

    added_fields = StructType.fromDDL("sequence_id long, offset long")
    return map_batches(
        sorted_pieces, pack_partition, StructType([*pieces.schema, *added_fields])
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the packed pieces' ``ids`` into one row per sequence.

    Each row also has ``doc_ids`` and ``offsets`` for building attention masks.
    """
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .select(
            "sequence_id",
            "length",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _lowest_set_bit_index(bits: int) -> int:
    return (bits & -bits).bit_length() - 1

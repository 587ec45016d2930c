"""Count item co-occurrences using tiled sparse matrix multiplication.

A self-join on member shuffles a number of rows quadratic in each member's item count. Instead,
items are hashed into blocks, and a *tile* is a pair of blocks. A member contributes two short lists
to each tile. The tile's task streams those lists into a bounded-size counter and returns only the
top ``k`` per item, so the full set of item pairs is never materialized as rows.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from logwake.operators.joins import broadcast_if_small, estimate_total_bytes
from logwake.session import shuffle_partitions
from logwake.storage import materialize, materialize_with_metrics

# Average number of items per block; at this size a tile's counter uses 2 to 18 MB.
BLOCK_ITEMS = 1500

# A member's blocks are joined in bands of about this size, so that a skewed member such as a
# crawler is spread across many tasks.
_BAND_BLOCKS = 16

# List pairs with more cells than this are added row by row; smaller pairs are added in one batch.
_DENSE_CELLS = 512

# A tile stays sparse until its buffered cells exceed this fraction of the dense matrix size.
_MAX_SPARSE_DENSITY = 1 / 8

_TOP_PAIRS_SCHEMA = (
    "block long, index long, other_block long, other_index long, shared long"
)

Cells = tuple[np.ndarray, np.ndarray, np.ndarray]

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_top_pairs(
    memberships: DataFrame,
    items: DataFrame,
    k: int,
    min_shared: int,
    items_per_block: int,
) -> DataFrame:
    """Return at least the top ``k`` ``other`` items that share a member with each ``item``.

    Only rows in ``items`` are considered. Each has a ``members`` count and a ``mask`` with one bit
    per member excluded from ``memberships``; the ``shared`` count includes those members too.
    """
    items, metrics = _assign_block_indices(items, items_per_block)
    width = metrics.width
    counter_dtype = np.min_scalar_type(metrics.most_members)

    def compute_tile_top_k(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block_ids = [scalar.as_py() for scalar in key]
        counter = _TileCounter(
            width, counter_dtype, diagonal=block_ids[0] == block_ids[1]
        )
        for batch in batches:
            counter.add(batch["entries"], batch["other_entries"])
        for (block, other_block), (rows, columns, counts) in zip(
            (block_ids, block_ids[::-1]), counter.best(k)
        ):
            arrays = [
                np.full(len(rows), block),
                rows,
                np.full(len(rows), other_block),
                columns,
                counts,
            ]
            column_names = ["block", "index", "other_block", "other_index", "shared"]
            top_k_batch = pa.record_batch(
                [array.astype(np.int64) for array in arrays], column_names
            )
            yield top_k_batch.filter(counts >= max(min_shared, 1))

    # Tiles are compute-heavy relative to their input size, so set the partition count explicitly.
    tile_keys = ["block", "other_block"]
    num_partitions = min(
        shuffle_partitions(memberships.sparkSession), math.comb(metrics.blocks + 1, 2)
    )
    grouped_tiles = (
        _tile_inputs(memberships, items)
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
    )
    item_lookup_df = items.select("block", "index", "item")
    return (
        grouped_tiles.applyInArrow(compute_tile_top_k, _TOP_PAIRS_SCHEMA)
        .join(
            item_lookup_df.toDF("other_block", "other_index", "other"),
            ["other_block", "other_index"],
        )
        .join(item_lookup_df, ["block", "index"])
        .select("item", "other", "shared")
    )


def _assign_block_indices(
    items: DataFrame, items_per_block: int
) -> tuple[DataFrame, Row]:
    """Assign each item a ``block`` and an ``index`` within that block, ordered by item.

    Also return metrics: the number of ``blocks``, the maximum block ``width`` and the maximum
    member count of any item (``most_members``).
    """
    # Split even a small catalogue into enough blocks to give every core a few tiles.
    num_cores = items.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(items.count() / items_per_block), math.ceil(math.sqrt(4 * num_cores))
    )
    bucketed_df = items.withColumn("block", pmod(xxhash64("item"), lit(num_blocks)))
    index = row_number().over(Window.partitionBy("block").orderBy("item")) - 1
    indexed_df = bucketed_df.withColumn("index", index)
    indexed_df, metrics = materialize_with_metrics(
        indexed_df,
        blocks=zeroifnull(F.max("block")) + 1,
        width=zeroifnull(F.max("index")) + 1,
        most_members=zeroifnull(F.max("members")),
        bytes=estimate_total_bytes(indexed_df),
    )
    return broadcast_if_small(indexed_df, metrics.bytes), metrics


def _tile_inputs(memberships: DataFrame, items: DataFrame) -> DataFrame:
    """Build ``entries`` and ``other_entries`` per member and tile on or above the diagonal."""
    num_bands = ceil(count("*").over(Window.partitionBy("member")) / _BAND_BLOCKS)
    entries_df = materialize(
        memberships.join(items, "item")
        .groupBy("member", "block")
        .agg(collect_list(struct("index", "mask")).alias("entries"))
        .withColumn("bands", num_bands)
        .repartition("member", "block")
    )
    band = pmod("block", "bands")
    other_band = explode(sequence(lit(0), col("bands") - 1))
    replicated_df = entries_df.select("member", "block", "entries", band, other_band)
    left_df = replicated_df.toDF("member", "block", "entries", "band", "other_band")
    right_df = replicated_df.toDF(
        "member", "other_block", "other_entries", "other_band", "band"
    )

    block = col("block")
    other_block = col("other_block")
    has_upper_triangle_pairs = (block < other_block) | (
        (block == other_block) & (size("entries") > 1)
    )
    join_keys = ["member", "band", "other_band"]
    return (
        left_df.join(right_df, join_keys)
        .where(has_upper_triangle_pairs)
        .drop(*join_keys)
    )


class _TileCounter:
    """Co-occurrence counter that stays sparse at low density, so its cost scales with its input."""

    def __init__(self, width: int, counter_dtype: np.dtype, diagonal: bool):
        self._width = width
        self._counter_type = counter_dtype
        self._diagonal = diagonal
        self._masks = np.zeros((2, width), np.int64)
        self._listed = [np.zeros(0, np.int64)]
        self._matrix = None

    def add(self, entries: pa.ListArray, other_entries: pa.ListArray) -> None:
        """Increment every cell in the Cartesian product of each pair of row and column lists."""
        rows = self._indexes(entries, 0)
        columns = self._indexes(other_entries, 1)
        heights = rows.value_lengths().to_numpy()
        widths = columns.value_lengths().to_numpy()
        cells_per_pair = heights.astype(np.int64) * widths
        remaining_capacity = _MAX_SPARSE_DENSITY * self._width**2 - sum(
            map(len, self._listed)
        )
        if self._matrix is None and cells_per_pair.sum() > remaining_capacity:
            self._matrix = np.zeros((self._width, self._width), self._counter_type)

        is_dense = (cells_per_pair > _DENSE_CELLS) & (self._matrix is not None)
        for pair_index in np.flatnonzero(is_dense):
            row_increment = np.zeros_like(self._matrix[0])
            row_increment[columns[pair_index].values.to_numpy()] = 1
            self._matrix[rows[pair_index].values.to_numpy()] += row_increment
        sparse_pairs = np.flatnonzero(~is_dense)
        pair_indices = np.repeat(sparse_pairs, heights[sparse_pairs])
        row_offsets = (
            rows.take(sparse_pairs).flatten().to_numpy().astype(np.int64) * self._width
        )
        flat_indices = (
            np.repeat(row_offsets, widths[pair_indices])
            + columns.take(pair_indices).flatten().to_numpy()
        )
        self._listed.append(flat_indices)
        while self._matrix is not None and self._listed:
            np.add.at(
                self._matrix.reshape(-1), self._listed.pop(), self._counter_type.type(1)
            )

    def best(self, k: int) -> list[Cells]:
        """Return the top ``k`` cells per row and then, for off-diagonal tiles, per column."""
        top_k_by_axis = (
            self._best_listed(k) if self._matrix is None else self._best_of_matrix(k)
        )
        return [next(top_k_by_axis)] if self._diagonal else list(top_k_by_axis)

    def _indexes(self, entries: pa.ListArray, side: int) -> pa.ListArray:
        indices, masks = entries.flatten().flatten()
        self._masks[side, indices.to_numpy()] = masks.to_numpy()
        offsets = entries.offsets.to_numpy()
        return pa.ListArray.from_arrays(offsets - offsets[0], indices)

    def _best_listed(self, k: int) -> Iterator[Cells]:
        flat_indices, counts = np.unique(
            np.concatenate(self._listed), return_counts=True
        )
        rows, columns = np.divmod(flat_indices, self._width)
        counts += np.bitwise_count(self._masks[0, rows] & self._masks[1, columns])
        counts[self._diagonal & (rows == columns)] = 0
        for indices, other_indices in ((rows, columns), (columns, rows)):
            order = np.lexsort((other_indices, -counts, indices))
            top_k = order[
                np.arange(len(order)) - np.searchsorted(indices[order], indices[order])
                < k
            ]
            yield indices[top_k], other_indices[top_k], counts[top_k]

    def _best_of_matrix(self, k: int) -> Iterator[Cells]:
        counts = self._matrix
        if self._masks.any():
            counts += np.bitwise_count(self._masks[0, :, None] & self._masks[1]) * (
                counts > 0
            )
        if self._diagonal:
            np.fill_diagonal(counts, 0)
        rows = np.arange(self._width)
        for matrix in (counts, counts.T):
            remaining_counts, top_k_cells = matrix.copy(), []
            for _ in range(k):
                columns = remaining_counts.argmax(axis=1)
                top_k_cells.append((rows, columns, remaining_counts[rows, columns]))
                remaining_counts[rows, columns] = 0
            yield tuple(map(np.concatenate, zip(*top_k_cells)))

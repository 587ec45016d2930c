"""Skew-resistant window operations that never sort all of a key's rows in one task.

``Window.partitionBy(key)`` sends all rows of a key to one task, and a single gateway IP or server
can account for a third of a log. These operators split each key into *blocks* (contiguous ranges
in sort order), process the blocks in parallel, and propagate only the boundary state that the
next block needs.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    floor,
    lag,
    lead,
    lit,
    sequence,
    spark_partition_id,
    struct,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from logwake.functions.times import HOUR, period_index
from logwake.session import shuffle_partitions
from logwake.storage import materialize_with_metrics

# Ratio of block length to lookback window; its inverse is the fraction of rows replicated.
_BLOCK_TO_WINDOW_RATIO = 60


def sort_key(time: str, tiebreak: str) -> Column:
    """Encode a timestamp and a 64-bit integer tiebreaker as a single numeric sort key.

    Unlike a struct, it lets ``min`` and ``max`` use hash aggregation instead of sort aggregation.
    """
    return unix_seconds(time).cast("decimal(12,0)") * Decimal(2**64) + col(tiebreak)


def split_skewed_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (non-skewed, skewed), where a skewed key exceeds half an average partition.

    A plain window is safe on the first DataFrame, so only the second needs block processing. There
    are at most two skewed keys per shuffle partition, which bounds the list sent to the driver.
    """
    rows, metrics = materialize_with_metrics(rows, total=count("*"))
    rows_per_partition = metrics.total / shuffle_partitions(rows.sparkSession)
    key_hash = xxhash64(key)
    skewed_keys = (
        rows.groupBy(key_hash).count().where(col("count") > rows_per_partition / 2)
    )
    is_skewed = key_hash.isin([hash_value for hash_value, _ in skewed_keys.collect()])
    return rows.where(~is_skewed), rows.where(is_skewed)


def with_lag_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    blocks: Sequence[Sequence[Column | str]],
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous_<column>`` (``lag``) and ``next_<column>`` (``lead``) within each key.

    ``order_by`` must be unique within a key. ``blocks`` lists increasingly coarse partitionings of
    the sort order, each nested in the next. A row with both neighbours in its block is resolved;
    only each block's first and last rows are matched at the next level, and finally across the key.
    """
    lag_struct = struct(lit(True).alias("_found"), *previous)
    lead_struct = struct(lit(True).alias("_found"), *following)
    is_resolved = col("_before").isNotNull() & col("_after").isNotNull()
    resolved_salt = when(is_resolved, xxhash64(*order_by))

    result = rows.withColumns({"_before": lit(None), "_after": lit(None)})
    for block in (*blocks, ()):
        window = Window.partitionBy(*keys, *block, resolved_salt).orderBy(*order_by)
        result = result.withColumns(
            {
                "_before": coalesce("_before", lag(lag_struct).over(window)),
                "_after": coalesce("_after", lead(lead_struct).over(window)),
            }
        )
    return result.select(
        *rows.columns,
        *(col("_before")[name].alias(f"previous_{name}") for name in previous),
        *(col("_after")[name].alias(f"next_{name}") for name in following),
    )


def with_trailing_sums(
    rows: DataFrame, keys: Sequence[str], time: str, **sums: tuple[str, int]
) -> DataFrame:
    """For each ``name=(column, lookback)``, add a rolling sum over the last ``lookback`` seconds.

    Both window bounds are inclusive. Aggregate to one row per key and second first to bound the
    block size. Rows near the end of a block are replicated into the next, so one shuffle is enough.
    """
    max_lookback = max(lookback for _, lookback in sums.values())
    block_seconds = max(HOUR, max_lookback * _BLOCK_TO_WINDOW_RATIO)
    epoch_seconds = unix_seconds(time)
    source_block = period_index(time, block_seconds)
    last_block = floor((epoch_seconds + max_lookback) / block_seconds)
    replicated = rows.withColumn("_block", explode(sequence(source_block, last_block)))
    window = Window.partitionBy(*keys, "_block").orderBy(epoch_seconds)
    trailing_sums = {
        name: F.sum(column).over(window.rangeBetween(-lookback, 0))
        for name, (column, lookback) in sums.items()
    }
    return (
        replicated.withColumns(trailing_sums)
        .where(col("_block") == source_block)
        .drop("_block")
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column | None = None,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` within each key, ties included, and per-key ``totals``.

    ``block`` must be a non-decreasing function of ``order_by``. If omitted, range partitioning
    creates evenly sized blocks at the cost of an extra shuffle. The task that combines a key's
    blocks sees only one summary row per block.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    partition_by_range = block is None
    if partition_by_range:
        rows = rows.repartitionByRange(*keys, *order_by)
        block = spark_partition_id()
    input_cols = {"_block": block, "_seed": lit(False), **sums, **maxima, **totals}
    block_rows, metrics = materialize_with_metrics(
        rows.withColumns(input_cols), last_block=zeroifnull(F.max("_block"))
    )

    # Each block starts with a seed row that aggregates all preceding blocks.
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seeds = block_rows.groupBy(*keys, "_block").agg(
        lit(True).alias("_seed"),
        *(F.sum(F.sum(name)).over(preceding_window).alias(name) for name in sums),
        *(F.max(F.max(name)).over(preceding_window).alias(name) for name in maxima),
        *(F.sum(F.sum(name)).over(key_window).alias(name) for name in totals),
    )

    running_window = Window.partitionBy(*keys, "_block").orderBy(
        desc("_seed"), *order_by
    )
    running_aggs = {
        **{name: F.sum(name).over(running_window) for name in sums},
        **{name: F.max(name).over(running_window) for name in maxima},
        **{name: first(name).over(running_window) for name in totals},
    }
    seeded = block_rows.unionByName(seeds, allowMissingColumns=True)
    if partition_by_range:
        # There are only as many blocks as tasks, so hash partitioning would put several in one.
        seeded = seeded.repartitionById(metrics.last_block + 1, "_block")
    return seeded.withColumns(running_aggs).where(~col("_seed")).drop("_block", "_seed")


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    Both sides should have one row per key and time. No row pairs are generated: the sides are
    unioned and the latest right row is forward-filled in time order.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time)]
    right_structs = right.select(*keys, time, struct(time, *value_cols).alias("_offer"))
    merged = left.unionByName(right_structs, allowMissingColumns=True)
    filled = with_running_aggregates(
        merged,
        keys,
        [time],
        period_index(time, HOUR),
        maxima={"_latest": col("_offer")},
    )
    matched_cols = (col("_latest")[name].alias(name) for name in value_cols)
    return filled.where(col("_offer").isNull()).select(*left.columns, *matched_cols)

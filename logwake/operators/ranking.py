"""Top-k lists, ranks and exact percentiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    when,
)

from logwake.operators.ordered import with_running_aggregates
from logwake.storage import materialize_as_table

# Each histogram block spans 2**_HISTOGRAM_BLOCK_BITS consecutive values.
_HISTOGRAM_BLOCK_BITS = 14


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    For ``k`` up to 1,000, Spark applies the limit in every task before the shuffle, so a large
    group is never shuffled in full to a single task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= k)


def with_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global row number as ``rank``, without moving all rows to one partition.

    Rows are numbered within range partitions, then offset by the sizes of preceding partitions.
    This needs only one count per partition. ``df`` is read twice, so pass a materialized DataFrame.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
    partitioned = materialize_as_table(partitioned.withColumns(id_cols))
    partition_stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_place").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - col("last")
    with_offsets = partitioned.join(
        broadcast(partition_stats.select("_range", offset.alias("_shift"))), "_range"
    )
    return with_offsets.withColumn("rank", col("_place") + col("_shift")).drop(
        *id_cols, "_shift"
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute nearest-rank percentiles of a non-null integer column, one row per group.

    The input is first reduced to a histogram. ``extra_aggs`` are evaluated over that histogram and
    can reference ``value_col`` and its frequency, ``count``.
    """
    count = col("count")
    ranked = with_running_aggregates(
        df.groupBy(*keys, value_col).count(),
        keys,
        [value_col],
        shiftright(value_col, _HISTOGRAM_BLOCK_BITS),
        sums={"_rank": count},
        totals={"_all": count},
    )
    percentiles = (
        F.min(when(col("_rank") * 100 >= col("_all") * percent, col(value_col))).alias(
            name
        )
        for name, percent in percents.items()
    )
    return ranked.groupBy(*keys).agg(*percentiles, *extra_aggs)

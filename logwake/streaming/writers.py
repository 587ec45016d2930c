"""State, checkpoint and sink helpers shared by all streaming jobs."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logwake.session import shuffle_partitions, temporary_settings
from logwake.sinks import (
    ParquetStore,
    Store,
    Table,
    VersionedStore,
    open_folder,
    open_store,
)
from logwake.storage import Folder, cached

BatchHandler = Callable[[DataFrame, int], object]

SMALL_STATE_PARTITIONS = 4

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_small_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the number of state partitions for queries started in this context.

    Use it when key cardinality does not grow with traffic. Every state partition, even an empty
    one, writes files in every micro-batch, so with a cluster's usual thousands of partitions that
    overhead would dominate. Parsing and partial aggregation still use all cores.
    """
    num_partitions = min(shuffle_partitions(spark), SMALL_STATE_PARTITIONS)
    return temporary_settings(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def use_large_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable the RocksDB state store for queries started in this context.

    Use it for state keyed by IP or message. State is kept off-heap and checkpoints are incremental.
    """
    return temporary_settings(spark, _ROCKSDB_STATE_SETTINGS)


def with_optional_watermark(
    events: DataFrame, time_column: str, lateness_seconds: int | None
) -> DataFrame:
    """Set a watermark on ``time_column``, unless ``lateness_seconds`` is None (unbounded)."""
    if lateness_seconds is None:
        return events
    return events.withWatermark(time_column, f"{lateness_seconds} seconds")


def is_new_checkpoint(spark: SparkSession, checkpoint: str) -> bool:
    """Return True if no run has recorded offsets in this checkpoint yet."""
    return not Folder(spark, checkpoint).exists("offsets")


def open_batch_store(
    spark: SparkSession, target: str, checkpoint: str, table: Table
) -> ParquetStore | VersionedStore:
    """Open a table that uses batch IDs to make writes idempotent.

    Raises ValueError if the checkpoint is new and the table is not empty. Batch IDs would restart
    at 0, so new batches would be treated as retries and silently skipped or overwrite earlier ones.
    """
    store = open_folder(spark, target, table)
    if is_new_checkpoint(spark, checkpoint) and not store.read().isEmpty():
        raise ValueError(
            f"{store.path} was written with another checkpoint. "
            "Resume from that one, or choose a new target."
        )
    return store


def snapshot_static_input(df: DataFrame, checkpoint: str, table: Table) -> ParquetStore:
    """Snapshot a static input to the checkpoint directory on the first run; restarts reuse it."""
    store = ParquetStore(df.sparkSession, checkpoint, table)
    if is_new_checkpoint(df.sparkSession, checkpoint):
        store.overwrite(df)
    return store


def start_foreach_batch(
    df: DataFrame, checkpoint: str, handle: BatchHandler, output_mode: str = "update"
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handle``, which must read it exactly once."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(handle)
    return writer.start(checkpointLocation=checkpoint)


def persisted(handle: BatchHandler) -> BatchHandler:
    """Wrap a handler to cache its micro-batch, so that multiple actions do not recompute it."""

    def handle_persisted(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            handle(batch_df, batch_id)

    return handle_persisted


def upsert_small_batch(store: Store, df: DataFrame) -> None:
    """Upsert a DataFrame that is expensive to compute but stays small regardless of traffic."""
    single_partition_df = df.repartition(1)
    with cached(single_partition_df):
        store.upsert(single_partition_df)


def start_upserts(
    df: DataFrame, target: str, checkpoint: str, table: Table
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table. Rows hold totals, so retries are idempotent."""
    store = open_store(df.sparkSession, target, table)
    return start_foreach_batch(
        df, checkpoint, persisted(lambda batch_df, _: store.upsert(batch_df))
    )


def start_appends(
    df: DataFrame, target: str, checkpoint: str, table: Table
) -> StreamingQuery:
    """Append finalized rows to a Parquet table exactly once, using Spark's file sink."""
    store = open_batch_store(df.sparkSession, target, checkpoint, table)
    return table.conform(df).writeStream.start(
        store.path,
        format="parquet",
        partitionBy=list(table.partitions),
        checkpointLocation=checkpoint,
    )


def run_available(df: DataFrame, checkpoint: str, handle: BatchHandler) -> None:
    """Process all available input past the checkpointed offsets, then stop."""
    writer = df.writeStream.trigger(availableNow=True).foreachBatch(handle)
    writer.start(checkpointLocation=checkpoint).awaitTermination()


def await_query(query: StreamingQuery, drain: bool = False) -> None:
    """Block until the query terminates or, with ``drain``, has processed all available input."""
    try:
        if drain:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()

"""The error monitor and its variants: count 404 and 500 responses per short event-time window."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    row_number,
    sha2,
    timestamp_seconds,
    unhex,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from logwake.analyses.windows import WINDOW_SECONDS, count_per_window
from logwake.functions.measures import ERROR_CODES
from logwake.functions.times import period_start, seconds_between, add_seconds
from logwake.operators.parsing import parse_error_events
from logwake.sinks import Table, open_store
from logwake.sinks.console import print_all
from logwake.storage import cached
from logwake.streaming.combining import pre_aggregate_within_partitions
from logwake.streaming.writers import (
    is_new_checkpoint,
    use_large_state,
    use_small_state,
    start_appends,
    start_foreach_batch,
    start_upserts,
    open_batch_store,
    with_optional_watermark,
)

LATENESS_SECONDS = 60

WINDOW_KEY = ("start_time", "end_time", "code")
ERROR_WINDOWS = Table(
    "stream_errors",
    "start_time timestamp, end_time timestamp, code string, count bigint",
    key=WINDOW_KEY,
    time_column="start_time",
    versioned=True,
)
CLOSED_WINDOWS = Table("closed_error_windows", ERROR_WINDOWS.columns, key=WINDOW_KEY)
UPDATE_LOG = Table(
    "error_updates",
    f"batch_no int, {ERROR_WINDOWS.columns}, position int",
    partitions=("batch_no",),
)


def running_error_counts(
    lines: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int | None = LATENESS_SECONDS,
    codes: Sequence[int] = ERROR_CODES,
) -> DataFrame:
    """Return the streaming count of error events per window and status code.

    Only error events advance the watermark. Spark applies it with a delay of one micro-batch: an
    event is dropped if its window ended at least ``lateness_seconds`` before the maximum error
    event time as of two micro-batches earlier.
    """
    # Spark's watermark starts at the epoch and would close earlier windows before any error arrives.
    # A clock reset can produce such timestamps, so clamp them to the epoch for state eviction.
    watermark_time = greatest("timestamp", timestamp_seconds(lit(0)))
    events = parse_error_events(lines, codes).withColumns(
        {
            "clock": watermark_time,
            "start_time": period_start("timestamp", window_seconds),
        }
    )
    counts = (
        with_optional_watermark(events, "clock", lateness_seconds)
        .groupBy(window("clock", f"{window_seconds} seconds"), "start_time", "code")
        .count()
    )
    end_time = add_seconds("start_time", window_seconds).alias("end_time")
    return counts.select("start_time", end_time, "code", "count")


def start_error_monitor(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    *,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int | None = LATENESS_SECONDS,
    codes: Sequence[int] = ERROR_CODES,
    keep_store: bool = False,
) -> StreamingQuery:
    """Upsert and print the error counts updated by each micro-batch.

    A new checkpoint has no state for the stored totals, so the first run resets the store unless
    ``keep_store`` is set. Restarting from an existing checkpoint always preserves the store.
    """
    spark = lines.sparkSession
    counts = running_error_counts(lines, window_seconds, lateness_seconds, codes)
    store = open_store(spark, target, ERROR_WINDOWS)
    if not keep_store and is_new_checkpoint(spark, checkpoint):
        store.reset()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A batch has at most one row per window and code, regardless of traffic volume.
        sorted_df = batch_df.coalesce(1).sortWithinPartitions("start_time", "code")
        with cached(sorted_df):
            if store.upsert(sorted_df):
                print_all(f"Error counts changed by batch {batch_id}", sorted_df)

    with use_small_state(spark):
        return start_foreach_batch(counts, checkpoint, write_batch)


def start_update_log(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    *,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int | None = LATENESS_SECONDS,
    batch_number: Callable[[int], int] = int,
) -> StreamingQuery:
    """Write a changelog of the error counts to a directory, one partition per micro-batch.

    ``batch_number`` maps Spark's batch ID to the stored ``batch_no``. A micro-batch updates at
    most two rows per window in its time range, so a single task can assign the row numbers.
    """
    store = open_batch_store(lines.sparkSession, target, checkpoint, UPDATE_LOG)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.withColumn("batch_no", lit(batch_number(batch_id)))
        position = row_number().over(
            Window.partitionBy("batch_no").orderBy("start_time", "code")
        )
        store.replace_partitions(updates.withColumn("position", position))

    counts = running_error_counts(lines, window_seconds, lateness_seconds)
    with use_small_state(lines.sparkSession):
        return start_foreach_batch(counts, checkpoint, write_batch)


def start_closed_windows(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    *,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingQuery:
    """Append each error window to a directory once, after the watermark has closed it."""
    counts = running_error_counts(lines, window_seconds, lateness_seconds)
    with use_small_state(lines.sparkSession):
        return start_appends(counts, target, checkpoint, CLOSED_WINDOWS)


def start_replay_guard(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    *,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int | None = None,
) -> StreamingQuery:
    """Upsert error counts after deduplicating messages by ``msg_id`` and log line.

    State holds only error events, with a digest in place of the line. Spark deduplicates after the
    shuffle, so a map-side pass keeps a message in a redelivery loop from overloading one task.
    """
    messages = lines.select(
        "msg_id", unhex(sha2("value", 256)).alias("digest"), "value"
    )
    events = with_optional_watermark(
        pre_aggregate_within_partitions(parse_error_events(messages)),
        "timestamp",
        lateness_seconds,
    )
    counts = count_per_window(events.dropDuplicates(), window_seconds)
    with use_large_state(lines.sparkSession):
        return start_upserts(counts, target, checkpoint, ERROR_WINDOWS)


def read_open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the error counts still held in a monitor's checkpointed state store."""
    state = spark.read.load(checkpoint, format="statestore")
    window_seconds = seconds_between("key.window.start", "key.window.end")
    end_time = add_seconds("key.start_time", window_seconds).alias("end_time")
    return state.select("key.start_time", end_time, "key.code", "value.count")


def find_undercounted_windows(
    lines: DataFrame, stored_counts: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return ``counted`` and ``dropped`` for windows undercounted relative to the full feed."""
    expected_counts = count_per_window(parse_error_events(lines), window_seconds)
    joined = expected_counts.join(
        stored_counts.withColumnRenamed("count", "counted"), list(WINDOW_KEY), "left"
    )
    actual_count = zeroifnull("counted")
    return joined.where(col("count") > actual_count).select(
        *WINDOW_KEY,
        actual_count.alias("counted"),
        (col("count") - actual_count).alias("dropped"),
    )

"""Convert log files into a recorded feed for testing streaming jobs on historical traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    posexplode,
    shiftright,
    timestamp_seconds,
    unix_date,
    when,
)

from logwake.functions import grammar
from logwake.functions.times import DAY, MINUTE, period_index, utc_date
from logwake.operators.joins import materialize_lookup
from logwake.operators.ordered import with_running_aggregates
from logwake.storage import materialize

BATCH_SECONDS = 15 * MINUTE

# Each block of a file spans 2 ** _BLOCK_BITS line IDs.
_BLOCK_BITS = 16


def simulate_realtime_feed(
    lines_df: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Convert ``access_log`` rows to ``log_feed`` rows by simulating real-time delivery.

    Each file is sent in line order, and a line's arrival time is the running maximum event time in
    its file. Out-of-order lines therefore arrive late, and a line without a timestamp arrives with
    the previous line. Timestamps after the ``shipped_on`` date indicate clock skew and are treated
    as null. Lines before a file's first timestamp arrive at that timestamp, and a file with no
    timestamps arrives at the start of its ``shipped_on`` date.

    Block start times are computed from timestamps alone, so the raw text is shuffled only once.
    """
    parsed_df = lines_df.withColumn("time", grammar.status_event_time_text())
    parsed_df = parsed_df.withColumn(
        "time", grammar.parse_log_time("time")
    ).withColumns(
        {
            "time": when(utc_date("time") <= col("shipped_on"), col("time")),
            "block": shiftright("line_id", _BLOCK_BITS),
        }
    )
    seeded_df = parsed_df.unionByName(
        _get_block_start_times(parsed_df), allowMissingColumns=True
    )
    sent_at = F.max("time").over(
        Window.partitionBy("log_file", "block").orderBy("line_id")
    )
    shipped_at = timestamp_seconds(unix_date("shipped_on").cast("bigint") * DAY)
    feed_df = seeded_df.withColumn("received_at", coalesce(sent_at, shipped_at))
    return feed_df.where(isnotnull("line_id")).select(
        col("line_id").alias("msg_id"),
        period_index("received_at", batch_seconds).cast("int").alias("batch_no"),
        "received_at",
        "server",
        "value",
    )


def _get_block_start_times(parsed_df: DataFrame) -> DataFrame:
    """For each block, return the maximum ``time`` of earlier blocks, or else the file's first."""
    timestamped_line_id = when(isnotnull("time"), col("line_id"))
    blocks_df = materialize(
        parsed_df.groupBy("log_file", "block").agg(
            F.max("time").alias("latest"),
            min_by("time", timestamped_line_id).alias("opening"),
            F.min(timestamped_line_id).alias("line_id"),
        )
    )
    file_starts_df = blocks_df.groupBy("log_file").agg(
        min_by("opening", "line_id").alias("opening")
    )
    boundaries = posexplode(array(lit(None), "latest")).alias("end", "time")
    running_max_df = with_running_aggregates(
        blocks_df.select("log_file", "block", boundaries),
        ["log_file"],
        ["block", "end"],
        shiftright("block", 24),
        maxima={"clock": col("time")},
    )
    starts_df = running_max_df.where("end = 0").join(
        materialize_lookup(file_starts_df), "log_file"
    )
    return starts_df.select(
        "log_file", "block", coalesce("clock", "opening").alias("time")
    )

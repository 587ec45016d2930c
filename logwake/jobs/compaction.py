"""Compact the feed archive's closed daily partitions into fewer files with one row per message."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from logwake.sinks import VersionedStore
from logwake.streaming.archive import FEED_ARCHIVE


def compact_archive(
    spark: SparkSession, target: str, cutoff_date: datetime.date
) -> list[str]:
    """Deduplicate the partitions before ``cutoff_date`` that have new rows, and return their dates.

    Each message keeps its earliest delivery and total delivery count. The new files are committed
    atomically, and only if every day's delivery count is unchanged. The archiving job must be
    stopped while this runs.
    """
    archive = VersionedStore(spark, target, FEED_ARCHIVE)
    days = sorted(
        day for day in archive.grown_partitions() if day and day < str(cutoff_date)
    )
    if not days:
        return []
    original = archive.read_partitions(days)

    def validate_delivery_counts(staged: DataFrame) -> None:
        negated_counts = original.select("received_on", -col("deliveries"))
        by_day = (
            staged.select("received_on", "deliveries")
            .union(negated_counts)
            .groupBy("received_on")
        )
        if (
            mismatches := by_day.agg(F.sum("deliveries").alias("gained"))
            .where("gained != 0")
            .take(1)
        ):
            raise ValueError(
                f"Compaction would change the deliveries of {mismatches[0].received_on}."
            )

    earliest = F.min(struct("received_at", "batch_no", "server")).alias("earliest")
    messages = original.groupBy("received_on", "msg_id", "value")
    messages = messages.agg(earliest, F.sum("deliveries").alias("deliveries"))
    # Rebalancing writes a small partition as one file and splits a large one into evenly sized files.
    compacted = (
        messages.select("*", "earliest.*")
        .drop("earliest")
        .hint("rebalance", "received_on")
    )
    archive.replace_partitions(compacted, check=validate_delivery_counts)
    return days

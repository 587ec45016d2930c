"""Replay a recorded feed through a streaming job in its original micro-batches."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from logwake.session import temporary_settings
from logwake.sinks import Store, Table, open_folder
from logwake.sources.tables import RAW_LINE_OPTIONS
from logwake.storage import Folder, new_shared_path

# Starts a query from a streaming DataFrame, an output target and a checkpoint location.
StreamingJob = Callable[[DataFrame, str, str], StreamingQuery]

# No-data micro-batches between deliveries would advance the watermark earlier than in the live run.
_DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# On local disk, Spark's default checkpoint file manager spawns several processes per file.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class Replay:
    """A recorded feed with a ``batch_no`` column, staged on shared storage for one job.

    Executors write each recorded batch to its own folder. A *delivery* is a list of batch numbers
    whose folders are moved into the stream's input folder in a single rename, so they form one
    micro-batch of any size. This requires a file system with atomic folder renames, such as HDFS.
    """

    def __init__(self, feed_df: DataFrame):
        self._spark = feed_df.sparkSession
        self._no_rows = feed_df.limit(0)
        self._root = new_shared_path(self._spark, "replay")
        self._folder = Folder(self._spark, self._root)
        self._delivered = 0
        self.target = f"{self._root}/results"
        self.checkpoint = f"{self._root}/checkpoint"

        writer = feed_df.withColumn("part", col("batch_no")).write.partitionBy("part")
        writer.options(**RAW_LINE_OPTIONS).parquet(f"{self._root}/recorded")
        batch_dirs = (
            name
            for name in self._folder.entry_names("recorded")
            if name.startswith("part=")
        )
        self.batch_numbers = sorted(
            int(name.removeprefix("part=")) for name in batch_dirs
        )
        self._folder.create("inbox")

    def as_recorded(self) -> list[list[int]]:
        """Return one delivery per recorded batch."""
        return [[batch_no] for batch_no in self.batch_numbers]

    def in_parts(self, max_deliveries: int) -> list[list[int]]:
        """Group consecutive batches into at most ``max_deliveries`` deliveries to replay faster."""
        chunk_size = max(math.ceil(len(self.batch_numbers) / max_deliveries), 1)
        offsets = range(0, len(self.batch_numbers), chunk_size)
        return [self.batch_numbers[offset : offset + chunk_size] for offset in offsets]

    def play(self, job: StreamingJob, deliveries: Sequence[Sequence[int]]) -> None:
        """Start the job, run one micro-batch per delivery, and stop it. A later call resumes it.

        An empty delivery triggers an empty micro-batch, which lets the job apply the latest
        watermark.
        """
        reader = self._spark.readStream.schema(self._no_rows.schema)
        lines_df = reader.parquet(f"{self._root}/inbox", recursiveFileLookup=True)
        settings = _DISABLE_NO_DATA_BATCHES | (
            _LOCAL_DISK_SETTINGS if self._folder.is_local() else {}
        )
        with temporary_settings(self._spark, settings):
            query = job(lines_df, self.target, self.checkpoint)
        try:
            for batch_numbers in deliveries:
                self._deliver(batch_numbers)
                query.processAllAvailable()
        finally:
            query.stop()

    def store(self, table: Table) -> Store:
        """Open the store for ``table`` in the job's output folder."""
        return open_folder(self._spark, self.target, table)

    def _deliver(self, batch_numbers: Sequence[int]) -> None:
        delivery_dir = f"delivery-{self._delivered}"
        self._delivered += 1
        self._folder.create(delivery_dir)
        if not batch_numbers:
            self._no_rows.write.parquet(f"{self._root}/{delivery_dir}/empty")
        for batch_no in batch_numbers:
            self._folder.move(
                f"recorded/part={batch_no}", f"{delivery_dir}/batch{batch_no}"
            )
        self._folder.move(delivery_dir, f"inbox/{delivery_dir}")

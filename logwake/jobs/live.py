"""Deployment entry point for the error monitor, requiring only source and target locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logwake.analyses.windows import WINDOW_SECONDS
from logwake.functions.measures import ERROR_CODES
from logwake.sinks import open_store
from logwake.sources.text import is_socket_address, stream_lines
from logwake.storage import new_shared_path
from logwake.streaming import monitor
from logwake.streaming.writers import await_query, is_new_checkpoint


def run_error_monitor(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str | None = None,
    *,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int | None = monitor.LATENESS_SECONDS,
    codes: Sequence[int] = ERROR_CODES,
    keep_store: bool = False,
    files_per_batch: int | None = None,
    drain: bool = False,
) -> DataFrame:
    """Monitor a feed until stopped (or, with ``drain``, until no input remains); return the table.

    ``source`` is ``tcp://host:port`` or a directory to watch for log files. ``target`` is a MongoDB
    URI or a directory. Without a ``checkpoint`` to resume from, the monitor starts from scratch.
    """
    checkpoint = checkpoint or new_shared_path(spark, "monitor")
    if is_socket_address(source) and not is_new_checkpoint(spark, checkpoint):
        raise ValueError(
            "A TCP feed cannot send old lines again, so it cannot be resumed. "
            "Start with a new checkpoint, and keep the store if its counts are still wanted."
        )
    query = monitor.start_error_monitor(
        stream_lines(spark, source, files_per_batch),
        target,
        checkpoint,
        window_seconds=window_seconds,
        lateness_seconds=lateness_seconds,
        codes=codes,
        keep_store=keep_store,
    )
    await_query(query, drain)
    return open_store(spark, target, monitor.ERROR_WINDOWS).read()

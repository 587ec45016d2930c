"""Backfill the error monitor's store from the complete log files."""

from pyspark.sql import DataFrame

from logwake.analyses.windows import WINDOW_SECONDS, count_per_window
from logwake.operators.parsing import parse_error_events
from logwake.sinks import open_store
from logwake.storage import materialize
from logwake.streaming.monitor import ERROR_WINDOWS


def backfill_error_windows(
    lines: DataFrame, target: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Recompute error counts per window, upsert them, and return the full table.

    The new counts overwrite the stored ones, so pass all lines for the period, not just late ones.
    """
    store = open_store(lines.sparkSession, target, ERROR_WINDOWS)
    store.upsert(
        materialize(count_per_window(parse_error_events(lines), window_seconds))
    )
    return store.read()

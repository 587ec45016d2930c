"""Status event counts over tumbling event-time windows, for batch or streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, window

from logwake.functions.times import DAY, period_index
from logwake.operators.ordered import with_running_aggregates

WINDOW_SECONDS = 10


def window_bounds() -> list[Column]:
    """Flatten an aggregation's ``window`` struct into ``start_time`` and ``end_time`` columns."""
    return [col("window")[bound].alias(f"{bound}_time") for bound in ("start", "end")]


def count_per_window(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count events per code in half-open, epoch-aligned windows. Empty windows are omitted."""
    counts = events.groupBy(
        window("timestamp", f"{window_seconds} seconds"), "code"
    ).count()
    return counts.select(*window_bounds(), "code", "count")


def with_position(counts: DataFrame) -> DataFrame:
    """Add ``position``, a 1-based row number ordered by ``start_time``, then ``code``."""
    day_bucket = period_index("start_time", DAY)
    return with_running_aggregates(
        counts, [], ["start_time", "code"], day_bucket, sums={"position": lit(1)}
    )

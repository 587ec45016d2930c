"""Sessionize timestamped rows by inactivity gap, using pre-aggregation instead of a full sort.

Time is bucketed into *slots* as long as the session gap, so all rows for a key within one slot
belong to the same session. Each slot is aggregated first, with partial aggregation before the
shuffle, and only the slots are sorted. With a 30-minute gap that is at most 48 rows per key per
day, regardless of the key's volume.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lag, lit, sequence, when

from logwake.functions.times import period_index, seconds_between

# Maps an output column name to (aggregate function, input column). The function must be able to
# re-aggregate its own partial results (sum, min, max).
Measures = Mapping[str, tuple[Callable[[Column | str], Column], Column]]


def slot_of(gap_seconds: int) -> Column:
    """Return the ``slot`` index for a row's ``event_time``."""
    return period_index("event_time", gap_seconds).alias("slot")


def slot_aggregates(measures: Measures) -> list[Column]:
    """Return the per-slot aggregations: ``first_time``, ``last_time`` and the measures."""
    return [
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in measures.items()
        ),
    ]


def merge_slots(
    slots_df: DataFrame, keys: Sequence[str], gap_seconds: int, measures: Measures
) -> DataFrame:
    """Merge aggregated slots into sessions with keys, ``start_time``, ``end_time`` and measures."""
    key_window = Window.partitionBy(*keys).orderBy("first_time")
    idle_seconds = seconds_between(lag("last_time").over(key_window), "first_time")
    session_start = when(
        coalesce(idle_seconds > gap_seconds, lit(True)), col("first_time")
    )
    return (
        slots_df.withColumn("start_time", session_start)
        .withColumn("start_time", F.max("start_time").over(key_window))
        .groupBy(*keys, "start_time")
        .agg(
            F.max("last_time").alias("end_time"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()),
        )
    )


def sessionize(
    df: DataFrame, keys: Sequence[str], gap_seconds: int, measures: Measures
) -> DataFrame:
    """Return one row per session, splitting at ``event_time`` gaps longer than ``gap_seconds``."""
    slots_df = df.groupBy(*keys, slot_of(gap_seconds)).agg(*slot_aggregates(measures))
    return merge_slots(slots_df, keys, gap_seconds, measures)


def join_sessions(
    df: DataFrame,
    sessions_df: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its session, given the output of :func:`explode_session_slots`."""
    slotted_df = df.withColumn("slot", slot_of(gap_seconds))
    return slotted_df.join(sessions_df, [*keys, "slot"], how).drop("slot")


def explode_session_slots(sessions_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Explode each session into one row per ``slot`` that it spans.

    A session covers consecutive slots, and sessions with the same key never share a slot, so key
    and slot identify it uniquely. Using both as the join key avoids skew by distributing even a
    very long session across the cluster.
    """
    slot_range = sequence(
        period_index("start_time", gap_seconds), period_index("end_time", gap_seconds)
    )
    return sessions_df.withColumn("slot", explode(slot_range))

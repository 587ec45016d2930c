"""Emit one alert per error spike and update the alerts when late events arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct
from pyspark.sql.streaming import StreamingQuery

from logwake.analyses.reliability import detect_error_spikes
from logwake.analyses.windows import WINDOW_SECONDS
from logwake.functions.times import HOUR, period_index, add_seconds
from logwake.operators.sessions import sessionize
from logwake.sinks import Table, open_store
from logwake.streaming.monitor import ERROR_WINDOWS, WINDOW_KEY, running_error_counts
from logwake.streaming.writers import (
    persisted,
    use_small_state,
    start_foreach_batch,
    upsert_small_batch,
)

ALERT_WINDOWS = Table(
    "alert_windows",
    ERROR_WINDOWS.columns,
    key=WINDOW_KEY,
    time_column="start_time",
    versioned=True,
)
ALERTS = Table(
    "spike_alerts",
    "code string, start_time timestamp, end_time timestamp, errors bigint, peak_count bigint, "
    "withdrawn boolean",
    key=("code", "start_time"),
    time_column="start_time",
    versioned=True,
)

# A spike only continues while it outgrows its own baseline, which would overflow a 64-bit count in
# under 90 minutes. An updated window therefore only affects alerts starting within this interval.
REACH_SECONDS = 2 * HOUR


def build_spike_alerts(counts: DataFrame) -> DataFrame:
    """Merge consecutive spike windows with the same status code into alerts."""
    spikes = detect_error_spikes(counts).withColumnRenamed("start_time", "event_time")
    measures = {"errors": (F.sum, col("count")), "peak_count": (F.max, col("count"))}
    alerts = sessionize(spikes, ["code"], WINDOW_SECONDS, measures)
    return alerts.withColumn("end_time", add_seconds("end_time", WINDOW_SECONDS))


def start_spike_alerts(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    *,
    lateness_seconds: int | None = None
) -> StreamingQuery:
    """Upsert each micro-batch's error counts and recompute the alerts near the updated windows.

    An alert that late events invalidate or merge into another is soft-deleted as ``withdrawn``,
    so consumers that acted on it can see the retraction. :func:`filter_active_alerts` excludes it.
    """
    window_store = open_store(lines.sparkSession, target, ALERT_WINDOWS)
    alert_store = open_store(lines.sparkSession, target, ALERTS)

    @persisted
    def update_alerts(batch_df: DataFrame, _: int) -> None:
        if not window_store.upsert(batch_df):
            return
        # Read one more period of counts than of alerts, since alerts depend on nearby windows.
        recomputed_alerts = build_spike_alerts(
            window_store.read_around(batch_df, 3 * REACH_SECONDS)
        )
        stored_alerts = alert_store.read_around(batch_df, 2 * REACH_SECONDS)
        alert_versions = recomputed_alerts.withColumn(
            "withdrawn", lit(False)
        ).unionByName(stored_alerts.withColumn("withdrawn", lit(True)))
        period = period_index("start_time", REACH_SECONDS)
        affected_periods = batch_df.select(
            explode(sequence(period - 1, period + 1)).alias("stretch")
        )
        preferred_version = F.min(
            struct("withdrawn", "end_time", "errors", "peak_count")
        ).alias("best")
        updated_alerts = (
            alert_versions.join(affected_periods, period == col("stretch"), "left_semi")
            .groupBy(*ALERTS.key)
            .agg(preferred_version)
            .select(*ALERTS.key, "best.*")
        )
        upsert_small_batch(alert_store, updated_alerts)

    counts = running_error_counts(lines, WINDOW_SECONDS, lateness_seconds)
    with use_small_state(lines.sparkSession):
        return start_foreach_batch(counts, checkpoint, update_alerts)


def filter_active_alerts(alerts: DataFrame) -> DataFrame:
    """Return the stored alerts that have not been withdrawn."""
    return alerts.where(~col("withdrawn")).drop("withdrawn")

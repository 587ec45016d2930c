"""Hourly traffic forecasts based on daily and weekly seasonality."""

import calendar
import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lead,
    least,
    lit,
    map_from_entries,
    percentile,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from logwake.functions.times import HOUR, period_index
from logwake.operators.parsing import filter_timestamped_requests
from logwake.storage import materialize

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY

# A low-traffic day is weighted by its fraction of typical traffic raised to this power, so that
# log lines misdated by an incorrect clock have negligible weight.
_SHRINKAGE_STRENGTH = 5


def traffic_forecast(
    requests: DataFrame, cutoff: datetime.date, horizon_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Return hourly ``actual`` and ``forecast`` request counts from midnight UTC on ``cutoff``.

    Each forecast is the weekday's level times the hour's share of daily traffic, both estimated
    from all requests before the cutoff. Levels are weighted means that give older weeks less
    weight. Shares are medians across days, for robustness to one-off spikes, and are smoothed
    over adjacent hours.

    The log is aggregated to hourly counts in one pass. All later steps use those counts, so their
    size depends on the date range rather than the traffic volume.
    """
    cutoff_hour = calendar.timegm(cutoff.timetuple()) // HOUR
    hour = col("hour")
    counts = filter_timestamped_requests(requests).groupBy(
        (period_index("event_time", HOUR) - cutoff_hour).alias("hour")
    )
    counts = materialize(counts.agg(count("*").alias("actual")))
    daily_history = _aggregate_daily_history(counts.where(hour < 0))
    calendar_cols = {
        "weekday": floor(hour / HOURS_PER_DAY) % DAYS_PER_WEEK,
        "clock": hour % HOURS_PER_DAY,
    }
    return (
        requests.sparkSession.range(horizon_hours, numPartitions=1)
        .toDF("hour")
        .withColumns(calendar_cols)
        .join(broadcast(counts.where(hour.between(0, horizon_hours))), "hour", "left")
        .join(broadcast(_estimate_weekday_levels(daily_history)), "weekday", "left")
        .join(broadcast(_estimate_hourly_shares(daily_history)), "clock", "left")
        .select(
            timestamp_seconds((hour + cutoff_hour) * HOUR).alias("start_time"),
            zeroifnull("actual").alias("actual"),
            zeroifnull(col("level") * col("share")).alias("forecast"),
        )
    )


def _aggregate_daily_history(counts: DataFrame) -> DataFrame:
    """Aggregate hourly counts into one row per ``day`` with traffic.

    Each row has a ``total``, counts by hour of day (``by_clock``) and a confidence weight
    (``belief``).
    """
    hourly_entries = collect_list(struct(pmod("hour", lit(HOURS_PER_DAY)), "actual"))
    daily_history = counts.groupBy(floor(col("hour") / HOURS_PER_DAY).alias("day")).agg(
        F.sum("actual").alias("total"),
        map_from_entries(hourly_entries).alias("by_clock"),
    )
    median_total = percentile("total", 0.5, col("total")).over(Window.partitionBy())
    return daily_history.withColumn(
        "belief", least(col("total") / median_total, lit(1.0)) ** _SHRINKAGE_STRENGTH
    )


def _estimate_weekday_levels(daily_history: DataFrame) -> DataFrame:
    """Estimate each weekday's ``level``, falling back to the overall level for unseen weekdays.

    Days without traffic count as zero, but gaps of a week or more are treated as missing logs.
    """
    day = col("day")
    day_window = Window.orderBy("day")
    gap = zeroifnull(lead(day).over(day_window)) - day
    spans = daily_history.select(
        "*",
        when(gap <= DAYS_PER_WEEK, gap).otherwise(1).alias("span"),
        least("belief", lead("belief").over(day_window)).alias("gap_belief"),
    )
    step = col("step")
    confidence = when(step == 0, col("belief")).otherwise(col("gap_belief"))
    weighted = spans.withColumn(
        "step", explode(sequence(lit(0), col("span") - 1))
    ).select(
        pmod(day + step, lit(DAYS_PER_WEEK)).alias("own_weekday"),
        when(step == 0, col("total")).otherwise(0).alias("total"),
        (confidence / floor((day + step) / DAYS_PER_WEEK) ** 2).alias("weight"),
        explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1))).alias("weekday"),
    )
    weekday_weight = when(col("own_weekday") == col("weekday"), col("weight"))
    means = (
        try_divide(F.sum(weight * col("total")), F.sum(weight))
        for weight in (weekday_weight, col("weight"))
    )
    return weighted.groupBy("weekday").agg(coalesce(*means).alias("level"))


def _estimate_hourly_shares(daily_history: DataFrame) -> DataFrame:
    """Estimate the ``share`` of daily traffic for each hour of day (``clock``).

    Falls back to a uniform distribution if the history shows no daily seasonality.
    """
    hour_of_day = col("clock")
    hours = daily_history.withColumn(
        "clock", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
    )
    share = zeroifnull(col("by_clock")[hour_of_day]) / col("total")
    median_share = percentile(
        share, 0.5, ceil(100 * col("belief") ** (1 / _SHRINKAGE_STRENGTH))
    )
    hours = hours.groupBy("clock").agg(median_share.alias("typical"))
    global_window = Window.partitionBy()
    profile = map_from_entries(
        collect_list(struct("clock", "typical")).over(global_window)
    )
    smoothed_sum = sum(
        col("profile")[pmod(hour_of_day + offset, lit(HOURS_PER_DAY))]
        for offset in (-1, 0, 0, 1)
    )
    share = try_divide(smoothed_sum / 4, F.sum("typical").over(global_window))
    hours = hours.withColumn("profile", profile)
    return hours.select("clock", coalesce(share, lit(1 / HOURS_PER_DAY)).alias("share"))

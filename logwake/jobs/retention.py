"""Retention policy for landed requests: roll up expired dates into daily totals.

A persisted cutoff date, the table's *horizon*, separates the detail and summary tiers. It only
advances, and only after the totals are written, so every date is in exactly one tier. The job deletes
no files: their owner cleans up partitions before the horizon, for example with a lifecycle rule.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros

from logwake.functions.measures import sum_or_zero
from logwake.sinks import ParquetStore, Table, VersionedStore

_TOTALS_SCHEMA = "log_date date, load bigint, code int, requests bigint, bytes bigint, landed_at bigint"


def expire_dates(detail_store: ParquetStore, cutoff: datetime.date) -> list[str]:
    """Roll up and expire the dates before ``cutoff``. Return the dates that were aggregated.

    Totals are replaced per date and load, so re-ingesting a date is idempotent. Late-arriving
    records come in a new load and are added by the next run.
    """
    if not detail_store.exists():
        raise ValueError(f"No requests were landed in {detail_store.path}.")
    summary_store = _get_summary_store(detail_store)
    horizon = max(cutoff, detail_store.horizon() or cutoff)
    expired_df = detail_store.files().where(col("log_date") < lit(horizon))
    dates = summary_store.partitions_of(
        _filter_unsummarized(expired_df, summary_store, detail_store.horizon())
    )
    if dates:
        totals = _aggregate_totals(
            expired_df.where(col("log_date").cast("string").isin(dates))
        )
        # Preserve existing totals for loads whose files have been deleted.
        combined_df = totals.withColumn("fresh", lit(True)).unionByName(
            summary_store.read_partitions(dates).withColumn("fresh", lit(False))
        )
        has_fresh_totals = F.max("fresh").over(Window.partitionBy("log_date", "load"))
        summary_store.replace_partitions(
            combined_df.withColumn("newest", has_fresh_totals).where("fresh = newest")
        )
    detail_store.expire_before(horizon)
    return sorted(dates)


def get_daily_totals(detail_store: ParquetStore) -> DataFrame:
    """Return request and byte totals by date, status and ``tier`` (detail or summary)."""
    summary_df = (
        _get_summary_store(detail_store)
        .read()
        .where(col("log_date") < lit(detail_store.horizon()))
    )
    summary_tier = summary_df.select(
        "log_date", "code", lit("summary").alias("tier"), "requests", "bytes"
    )
    return (
        summary_tier.union(
            detail_store.read().select(
                "log_date", "code", lit("detail"), lit(1), "size"
            )
        )
        .groupBy("log_date", "code", "tier")
        .agg(F.sum("requests").alias("requests"), sum_or_zero("bytes").alias("bytes"))
    )


def get_summary_table(detail_table: Table) -> Table:
    """Return the companion table that holds daily totals for a detail table's expired dates."""
    return Table(
        f"{detail_table.name}_daily_totals",
        _TOTALS_SCHEMA,
        partitions=("log_date",),
        versioned=True,
    )


def _get_summary_store(detail_store: ParquetStore) -> VersionedStore:
    return VersionedStore(
        detail_store.spark,
        detail_store.path.rpartition("/")[0],
        get_summary_table(detail_store.table),
    )


def _landed_at() -> Column:
    return unix_micros("_metadata.file_modification_time")


def _filter_unsummarized(
    expired_df: DataFrame, summary_store: VersionedStore, horizon: datetime.date | None
) -> DataFrame:
    """Filter to newly expired dates and late-arriving files, so Spark skips all other files."""
    is_summarized = col("log_date") < lit(horizon)
    watermark = (
        summary_store.read().where(is_summarized).agg(F.max("landed_at")).first()[0]
    )
    if watermark is None:
        return expired_df
    late_df = expired_df.where(is_summarized & (_landed_at() > watermark))
    return (
        expired_df.where(~is_summarized)
        .select("log_date")
        .union(late_df.select("log_date"))
    )


def _aggregate_totals(requests: DataFrame) -> DataFrame:
    load_id = col("load") if "load" in requests.columns else lit(0).cast("bigint")
    projected_df = requests.select(
        "log_date", load_id.alias("load"), "code", "size", _landed_at().alias("at")
    )
    return projected_df.groupBy("log_date", "load", "code").agg(
        count("*").alias("requests"),
        sum_or_zero("size").alias("bytes"),
        F.max("at").alias("landed_at"),
    )

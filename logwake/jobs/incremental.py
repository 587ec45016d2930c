"""Scheduled incremental jobs that process only the files added since their last run.

Each job reads a file stream, processes the available input and stops. The stream's checkpoint is
the durable record of processed files. Each *load* (micro-batch) writes to its own partitions, so
retries are idempotent: they overwrite the previous attempt instead of appending to it. A target and
its checkpoint are coupled: never reuse one without the other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from logwake.analyses import status
from logwake.jobs.landing import REQUESTS, with_log_date
from logwake.jobs.reports import STATUS_REPORT
from logwake.operators.parsing import parse_requests
from logwake.sinks import ParquetStore, Table
from logwake.streaming.writers import run_available, open_batch_store

LOADED_REQUESTS = Table(
    "loaded_requests",
    f"log_file string, run int, {REQUESTS.columns}, load bigint",
    partitions=("log_date", "load"),
)
STATUS_TOTALS = Table(
    "status_totals", "code int, count bigint, load bigint", partitions=("load",)
)
STATUS_REPORTS = Table(
    "status_reports", f"run int, {STATUS_REPORT.columns}", partitions=("run",)
)


def land_new_files(
    lines: DataFrame, target: str, checkpoint: str, run: int
) -> DataFrame:
    """Load requests from new files, tagged with ``run``, and return the full table.

    ``lines`` is a stream with ``log_file`` and ``value`` columns. Late-arriving lines are written
    to the partition for their event date.
    """
    store = open_batch_store(lines.sparkSession, target, checkpoint, LOADED_REQUESTS)

    def write_batch(requests: DataFrame, batch_id: int) -> None:
        store.replace_partitions(
            requests.withColumns({"run": lit(run), "load": lit(batch_id)})
        )

    run_available(with_log_date(parse_requests(lines)), checkpoint, write_batch)
    return store.read()


def update_status_report(
    lines: DataFrame, target: str, checkpoint: str, run: int
) -> DataFrame:
    """Add counts from new files to the running totals and save a report snapshot for ``run``.

    Returns the reports of all runs so far.
    """
    totals_store = open_batch_store(
        lines.sparkSession, target, checkpoint, STATUS_TOTALS
    )
    reports_store = ParquetStore(lines.sparkSession, target, STATUS_REPORTS)

    def update_totals(requests: DataFrame, batch_id: int) -> None:
        previous_totals = _get_latest_totals(
            totals_store.read().where(col("load") < batch_id)
        )
        merged = previous_totals.union(status.count_by_status(requests)).groupBy("code")
        counts = merged.agg(F.sum("count").alias("count"))
        totals_store.replace_partitions(counts.withColumn("load", lit(batch_id)))

    run_available(parse_requests(lines).select("code"), checkpoint, update_totals)
    report = status.build_report_from_counts(_get_latest_totals(totals_store.read()))
    reports_store.replace_partitions(report.withColumn("run", lit(run)))
    return reports_store.read()


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return the latest count per status code. Counts are cumulative, so this is the current total."""
    return totals.groupBy("code").agg(max_by("count", "load").alias("count"))

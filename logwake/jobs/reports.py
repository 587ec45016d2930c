"""Batch reports for request counts by HTTP status and top client IPs.

Each job reads log files from ``source``, overwrites its table in ``target`` (a directory or a MongoDB
URI), then prints and returns the stored table. The log is read once; printing reads the stored result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from logwake.analyses import clients, status
from logwake.functions.measures import sum_or_zero
from logwake.operators.parsing import parse_requests
from logwake.sinks import Table, open_store
from logwake.sinks.console import print_rows
from logwake.sources.text import read_lines
from logwake.storage import materialize

STATUS_REPORT = Table(
    "batch_http_codes",
    "code int, count bigint, description string, frequence double",
    key=("code",),
)
TOP_IPS = Table("batch_top_ips", "ip string, count bigint", key=("ip",))


def run_status_report(
    spark: SparkSession, source: str, target: str, labels: DataFrame | None = None
) -> DataFrame:
    """Count valid requests per HTTP status and write the labelled report."""
    requests = parse_requests(read_lines(spark, source))
    return _publish_status_report(status.build_status_report(requests, labels), target)


def run_top_ips(
    spark: SparkSession, source: str, target: str, k: int = clients.TOP_CLIENTS
) -> DataFrame:
    """Compute and write the top ``k`` IPs by valid request count."""
    requests = parse_requests(read_lines(spark, source))
    return _publish_top_ips(clients.count_by_ip(requests), target, k)


def run_reports(
    spark: SparkSession, source: str, target: str, k: int = clients.TOP_CLIENTS
) -> tuple[DataFrame, DataFrame]:
    """Write both reports from a single scan of the log.

    Grouping sets count by status and by IP in one aggregation, so only the counts are
    materialized, never the parsed log.
    """
    requests = parse_requests(read_lines(spark, source))
    counts = materialize(
        requests.groupingSets([["code"], ["ip"]], "code", "ip").count()
    )
    by_status = counts.where(isnotnull("code")).drop("ip")
    by_ip = counts.where(isnotnull("ip")).drop("code")
    return (
        _publish_status_report(status.build_report_from_counts(by_status), target),
        _publish_top_ips(by_ip, target, k),
    )


def _publish_status_report(report: DataFrame, target: str) -> DataFrame:
    store = open_store(report.sparkSession, target, STATUS_REPORT)
    store.overwrite(report)
    stored_df = store.read()
    print(f"Requests analysed: {stored_df.agg(sum_or_zero('count')).first()[0]}")
    print_rows(
        "Requests per HTTP status",
        stored_df,
        status.status_ranking_order(),
        status.MAX_CODES,
    )
    return stored_df


def _publish_top_ips(counts: DataFrame, target: str, k: int) -> DataFrame:
    store = open_store(counts.sparkSession, target, TOP_IPS)
    store.overwrite(clients.get_top_counts(counts, k))
    stored_df = store.read()
    print_rows(f"The {k} busiest addresses", stored_df, clients.ip_ranking_order(), k)
    return stored_df

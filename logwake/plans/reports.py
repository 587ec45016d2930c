"""End-to-end batch report plans that read text files and write output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logwake.analyses import status
from logwake.jobs import reports
from logwake.plans.inputs import export_log_as_text, read_log_requests
from logwake.plans.terms import STATUS_LABEL_OR_DEFAULT, COMMON_CTES, rounded_ratio_sql
from logwake.sources.tables import read_table
from logwake.storage import new_shared_path

_FREQUENCY_EXPR = rounded_ratio_sql("count(*)", "sum(count(*)) OVER ()")


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per HTTP status, with each status's label and share of the total."""
    source = export_log_as_text(spark, data_dir)
    target = new_shared_path(spark, "reports")
    return reports.run_status_report(spark, source, target)


STATUS_REPORT_SQL = f"""{COMMON_CTES}
SELECT code, count(*) AS count, {STATUS_LABEL_OR_DEFAULT} AS description, {_FREQUENCY_EXPR} AS frequence
FROM requests GROUP BY code"""


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten IP addresses by request count."""
    return reports.run_top_ips(
        spark, export_log_as_text(spark, data_dir), new_shared_path(spark, "reports")
    )


TOP_IPS_SQL = f"""{COMMON_CTES}
SELECT ip, count(*) AS count FROM requests GROUP BY ip ORDER BY count DESC, ip LIMIT 10"""


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both batch reports from a single scan of the log and union the results."""
    source = export_log_as_text(spark, data_dir)
    target = new_shared_path(spark, "reports")
    by_status, by_ip = reports.run_reports(spark, source, target)
    status_df = by_status.select(
        lit("status").alias("report"),
        col("code").cast("string").alias("item"),
        "count",
        "description",
        "frequence",
    )
    top_ips_df = by_ip.select(
        lit("top_ips").alias("report"), col("ip").alias("item"), "count"
    )
    return status_df.unionByName(top_ips_df, allowMissingColumns=True)


RUN_REPORTS_SQL = f"""
SELECT 'status' AS report, code::VARCHAR AS item, count, description, frequence
FROM ({STATUS_REPORT_SQL})
UNION ALL SELECT 'top_ips', ip, count, NULL, NULL FROM ({TOP_IPS_SQL})"""


def status_custom_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ranked status report using labels from the operator-maintained lookup table."""
    labels_df = read_table(spark, data_dir, "code_labels")
    return status.with_row_number(
        status.build_status_report(read_log_requests(spark, data_dir), labels_df)
    )


STATUS_CUSTOM_LABELS_SQL = f"""{COMMON_CTES}
SELECT requests.code, count(*) AS count, coalesce(description, 'Autre code') AS description,
    {_FREQUENCY_EXPR} AS frequence,
    (row_number() OVER (ORDER BY count(*) DESC, requests.code))::INT AS position
FROM requests LEFT JOIN code_labels USING (code) GROUP BY requests.code, description"""

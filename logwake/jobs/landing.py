"""Parse log files once into a typed Parquet table, so downstream jobs can skip text parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from logwake.functions.measures import sum_or_zero
from logwake.functions.times import utc_date
from logwake.operators.parsing import parse_requests
from logwake.sinks import ParquetStore, Table
from logwake.sources.text import read_lines

REQUESTS = Table(
    "requests",
    "ip string, logname string, user string, timestamp string, method string, url string, "
    "protocol string, code int, size bigint, event_time timestamp, log_date date",
    partitions=("log_date",),
)


def with_log_date(requests: DataFrame) -> DataFrame:
    """Add ``log_date``, the UTC date of the event time; null if the event time is missing."""
    return requests.withColumn("log_date", utc_date("event_time"))


def land_requests(requests: DataFrame, target: str) -> ParquetStore:
    """Overwrite the requests table under ``target``, partitioned by ``log_date``.

    No shuffle is needed: a log file covers few dates, so each task writes few files.
    """
    store = ParquetStore(requests.sparkSession, target, REQUESTS)
    store.overwrite(with_log_date(requests))
    return store


def land_logs(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the valid lines of the log files under ``source`` and return the stored table."""
    return land_requests(parse_requests(read_lines(spark, source)), target).read()


def summarize_landed_requests(requests: DataFrame) -> DataFrame:
    """Aggregate request count, distinct IPs, bytes and first/last event time per ``log_date``."""
    return requests.groupBy("log_date").agg(
        count("*").alias("requests"),
        count_distinct("ip").alias("ips"),
        sum_or_zero("size").alias("bytes"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )

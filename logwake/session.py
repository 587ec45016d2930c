"""SparkSession setup for the CLI, and temporary configuration overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These defaults do not affect results, and spark-submit settings take precedence.
SQL_DEFAULTS = {
    # Only affects how timestamps are displayed.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Logs compress well, so even a small file has enough lines to justify several tasks.
    "spark.sql.files.openCostInBytes": "1m",
}

_STARTUP_SETTINGS = {
    # Capturing call sites doubles the time that Python takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_SETTINGS_LOCK = threading.RLock()


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resources are left to ``spark-submit``."""
    settings = {**_STARTUP_SETTINGS, **(overrides or {})}
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    defaults = dict(SQL_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    spark_conf = spark.sparkContext.getConf()
    for key, value in defaults.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a block. Streaming queries started in the block keep them.

    A lock is held for the whole block so that threads cannot revert each other's overrides.
    """
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

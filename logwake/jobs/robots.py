"""Quarantine bot traffic from the main requests table, based on the latest verdict for each IP."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, struct

from logwake.functions.measures import sum_or_zero
from logwake.jobs.landing import REQUESTS, with_log_date
from logwake.operators.joins import materialize_lookup
from logwake.sinks import Table, VersionedStore
from logwake.storage import materialize

MAIN, SIDE = (
    Table(
        name,
        f"line_id bigint, {REQUESTS.columns}",
        key=("log_date", "line_id"),
        partitions=("log_date",),
        versioned=True,
    )
    for name in ("main_requests", "robot_requests")
)


def initialize_main_table(requests: DataFrame, target: str) -> None:
    """Reset the bot table and overwrite the main table. Each request needs a unique ``line_id``."""
    main_store, bot_store = _get_stores(requests.sparkSession, target)
    bot_store.reset()
    main_store.overwrite(with_log_date(requests))


def get_bot_ips(verdicts: DataFrame) -> DataFrame:
    """Return each ``ip`` whose latest non-null verdict classifies it as a bot."""
    latest_is_bot = F.max(struct("reviewed_on", "verdict_id", "is_bot"))[
        "is_bot"
    ].alias("is_bot")
    latest_verdicts = (
        verdicts.where(isnotnull("is_bot")).groupBy("ip").agg(latest_is_bot)
    )
    return latest_verdicts.where("is_bot").select("ip")


def apply_bot_verdicts(verdicts: DataFrame, target: str) -> DataFrame:
    """Move bot requests to the bot table and restore all others to the main table.

    Returns request counts per date: rows now in the main table (``kept``) and the bot table
    (``set_aside``), and rows quarantined (``moved_out``) and restored (``moved_back``) by this run.
    """
    main_store, bot_store = _get_stores(verdicts.sparkSession, target)
    bot_ips = materialize_lookup(get_bot_ips(verdicts).withColumn("is_bot", lit(True)))
    restored_counts = _move_requests(
        bot_store, main_store, bot_ips, moving_robots=False
    )
    quarantined_counts = _move_requests(
        main_store, bot_store, bot_ips, moving_robots=True
    )
    counts = {
        "kept": main_store.read().groupBy("log_date").count(),
        "set_aside": bot_store.read().groupBy("log_date").count(),
        "moved_out": quarantined_counts,
        "moved_back": restored_counts,
    }
    metric_dfs = (df.withColumnRenamed("count", name) for name, df in counts.items())
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return combined_df.groupBy("log_date").agg(
        *(sum_or_zero(name).alias(name) for name in counts)
    )


def _get_stores(
    spark: SparkSession, target: str
) -> tuple[VersionedStore, VersionedStore]:
    return VersionedStore(spark, target, MAIN), VersionedStore(spark, target, SIDE)


def _move_requests(
    source: VersionedStore,
    destination: VersionedStore,
    bot_ips: DataFrame,
    moving_robots: bool,
) -> DataFrame:
    """Move either bot or non-bot requests and return the number moved per date.

    Rows are upserted into the destination before being removed from the source. A failure in
    between leaves them in both tables, and the next run completes or reverses the move.
    """
    should_move = isnotnull("is_bot") == moving_robots
    outgoing_df = materialize(
        source.read().join(bot_ips, "ip", "left").where(should_move)
    )
    if destination.upsert(outgoing_df):
        dates = source.partitions_of(outgoing_df)
        remaining_df = (
            source.read_partitions(dates)
            .join(bot_ips, "ip", "left")
            .where(~should_move)
        )
        source.replace_partitions(remaining_df, emptied=dates)
    return outgoing_df.groupBy("log_date").count()

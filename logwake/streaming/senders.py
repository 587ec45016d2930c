"""Monitor the heartbeats of the feed's servers, since a stalled sender can mask errors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from logwake.functions.times import MINUTE, seconds_between
from logwake.sinks import Table, open_store
from logwake.streaming.writers import use_small_state, start_foreach_batch

HEARTBEATS = Table(
    "sender_heartbeats",
    "server string, lines bigint, last_heard timestamp, silent_seconds bigint, stalled boolean",
    key=("server",),
)


def start_heartbeats(
    deliveries: DataFrame,
    target: str,
    checkpoint: str,
    *,
    patience_seconds: int = 5 * MINUTE
) -> StreamingQuery:
    """After each micro-batch, store each server's last delivery time and whether it has stalled.

    Idle time is measured against the latest delivery from any server, not wall-clock time, to avoid
    false alerts while processing a backlog. State and output both hold one row per server.
    """
    store = open_store(deliveries.sparkSession, target, HEARTBEATS)
    idle_seconds = seconds_between(
        "last_heard", F.max("last_heard").over(Window.partitionBy())
    )
    status_columns = {
        "silent_seconds": idle_seconds,
        "stalled": idle_seconds > patience_seconds,
    }

    def write_batch(batch_df: DataFrame, _: int) -> None:
        store.overwrite(batch_df.withColumns(status_columns))

    server_stats = deliveries.groupBy("server").agg(
        count("*").alias("lines"), F.max("received_at").alias("last_heard")
    )
    with use_small_state(deliveries.sparkSession):
        return start_foreach_batch(server_stats, checkpoint, write_batch, "complete")

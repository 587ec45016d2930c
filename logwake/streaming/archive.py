"""Archive the raw feed so that it can be replayed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from logwake.functions.times import utc_date
from logwake.sinks import Table
from logwake.sources.tables import SCHEMAS
from logwake.streaming.writers import start_foreach_batch, open_batch_store

FEED_ARCHIVE = Table(
    "feed_archive",
    f"{SCHEMAS['log_feed']}, received_on date, deliveries bigint",
    partitions=("received_on",),
    versioned=True,
)


def start_archive(
    deliveries: DataFrame, target: str, checkpoint: str
) -> StreamingQuery:
    """Append each raw delivery exactly once to a table partitioned by arrival date."""
    archive = open_batch_store(
        deliveries.sparkSession, target, checkpoint, FEED_ARCHIVE
    )
    dated_deliveries = deliveries.withColumns(
        {"received_on": utc_date("received_at"), "deliveries": lit(1)}
    )
    return start_foreach_batch(dated_deliveries, checkpoint, archive.append)

"""A star schema for dashboards: facts plus client and page dimensions with stable surrogate keys.

Each load of new files adds one partition to each table. Key assignment depends only on earlier
loads and the current load's values, so retrying an interrupted load is idempotent.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
)

from logwake.functions.measures import sum_or_zero
from logwake.functions.urls import extract_path, path_to_route
from logwake.operators.joins import materialize_lookup
from logwake.operators.parsing import parse_requests
from logwake.operators.ranking import with_global_rank
from logwake.sinks import Table, VersionedStore
from logwake.storage import materialize_as_table
from logwake.streaming.writers import run_available, open_batch_store


class Dimension(NamedTuple):
    """A dimension table that maps a natural key (``value``) to a surrogate key (``key``)."""

    table: Table
    value: str
    key: str


def _define_load_partitioned_table(name: str, columns: str) -> Table:
    return Table(name, f"{columns}, load bigint", partitions=("load",), versioned=True)


CLIENTS = _define_load_partitioned_table(
    "mart_clients", "client_key bigint, ip string, first_run int"
)
PAGES = _define_load_partitioned_table(
    "mart_pages", "page_key bigint, path string, route string, first_run int"
)
FACTS = _define_load_partitioned_table(
    "mart_facts",
    "client_key bigint, page_key bigint, event_time timestamp, server string, method string, "
    "code int, size bigint",
)
_DIMENSIONS = (
    Dimension(PAGES, "path", "page_key"),
    Dimension(CLIENTS, "ip", "client_key"),
)


def load_mart(lines: DataFrame, target: str, checkpoint: str, run: int) -> DataFrame:
    """Load requests from new files into the mart and return the result of :func:`summarize_pages`.

    ``lines`` is a stream with ``server`` and ``value`` columns. Each load commits its facts last,
    after validating that every foreign key matches exactly one dimension row.
    """
    fact_store = open_batch_store(lines.sparkSession, target, checkpoint, FACTS)

    def write_batch(requests: DataFrame, batch_id: int) -> None:
        enriched = requests = materialize_as_table(requests)
        for dimension in _DIMENSIONS:
            key_lookup = _extend_dimension(dimension, requests, target, batch_id, run)
            enriched = enriched.join(
                materialize_lookup(key_lookup), dimension.value, "left"
            )
        facts = enriched.withColumn("load", lit(batch_id))
        fact_store.replace_partitions(
            facts, check=lambda staged: validate_dimension_keys(staged, target)
        )

    columns = (
        "ip",
        extract_path("url").alias("path"),
        "event_time",
        "server",
        "method",
        "code",
        "size",
    )
    run_available(parse_requests(lines).select(*columns), checkpoint, write_batch)
    return summarize_pages(lines.sparkSession, target)


def validate_dimension_keys(facts: DataFrame, target: str) -> None:
    """Raise ``ValueError`` unless every foreign key in ``facts`` matches exactly one dimension row."""
    for table, _, surrogate_key in _DIMENSIONS:
        dimension_rows = VersionedStore(facts.sparkSession, target, table).read()
        fact_keys = facts.select(surrogate_key, lit(False).alias("stored"))
        all_keys = fact_keys.union(dimension_rows.select(surrogate_key, lit(True)))
        is_invalid = ~bool_and("stored") & (count_if("stored") != 1)
        if (
            violations := all_keys.groupBy(surrogate_key)
            .agg(is_invalid.alias("faulty"))
            .where("faulty")
            .take(1)
        ):
            raise ValueError(
                f"The {surrogate_key} {violations[0][surrogate_key]} is not in {table.name} exactly once."
            )


def summarize_pages(spark: SparkSession, target: str) -> DataFrame:
    """Return the request count, distinct client count and total bytes for each stored page."""
    facts, pages = (
        VersionedStore(spark, target, table).read() for table in (FACTS, PAGES)
    )
    totals = facts.groupBy("page_key").agg(
        count("*").alias("requests"),
        count_distinct("client_key").alias("clients"),
        sum_or_zero("size").alias("bytes"),
    )
    return pages.join(totals, "page_key").select(
        "path", "page_key", "route", "first_run", "requests", "clients", "bytes"
    )


def _extend_dimension(
    dimension: Dimension, requests: DataFrame, target: str, batch_id: int, run: int
) -> DataFrame:
    """Assign the next surrogate keys to new values in sorted order; return the batch's key lookup."""
    table, natural_key, surrogate_key = dimension
    store = VersionedStore(requests.sparkSession, target, table)
    existing_keys = (
        store.read().where(col("load") < batch_id).select(natural_key, surrogate_key)
    )
    batch_keys = materialize_as_table(
        requests.select(natural_key).distinct().join(existing_keys, natural_key, "left")
    )
    max_key = existing_keys.agg(F.max(surrogate_key)).first()[0] or 0
    new_keys = with_global_rank(batch_keys.where(isnull(surrogate_key)), [natural_key])
    new_keys = new_keys.select(
        natural_key, (col("rank") + max_key).alias(surrogate_key)
    )
    attributes = {
        "route": path_to_route(natural_key),
        "first_run": lit(run),
        "load": lit(batch_id),
    }
    store.replace_partitions(new_keys.withColumns(attributes))
    return batch_keys.where(isnotnull(surrogate_key)).union(new_keys)

"""Frequent sequential pattern mining over sessions."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    struct,
)

from logwake.operators.joins import materialize_lookup
from logwake.operators.sessions import join_sessions, explode_session_slots, sessionize
from logwake.storage import materialize, materialize_with_metrics, materialize_as_table

# Maximum pattern length preserved by session compression.
MAX_PATTERN_LENGTH = 4

# Sessions with up to this many events are mined without compression.
_SHORT_SESSION_EVENTS = 64


def mine_frequent_sequences(
    df: DataFrame,
    keys: Sequence[str],
    gap: int,
    order_key: Column,
    item: Column,
    *,
    min_share: float,
    min_sessions: int,
) -> DataFrame:
    """Return each frequent ``sequence`` of two to four items and its support count, ``sessions``.

    Items need not be consecutive. Mining uses MLlib's PrefixSpan, which needs each session in one
    row. Session length is unbounded, so long sessions are first compressed to an equivalent whose
    length depends only on the number of frequent items. The counts are exact.
    """
    events = materialize(
        df.select(*keys, "event_time", order_key.alias("place"), item.alias("item"))
    )
    sessions, metrics = materialize_with_metrics(
        sessionize(events, keys, gap, {"events": (F.sum, lit(1))}), total=count("*")
    )
    min_support_count = max(
        min_sessions, math.ceil(metrics.total * Fraction(str(min_share)))
    )

    session_keys = [*keys, "start_time", "end_time"]
    long_session_slots = materialize_lookup(
        explode_session_slots(
            sessions.where(col("events") > _SHORT_SESSION_EVENTS), gap
        )
    )
    long_events = join_sessions(events, long_session_slots, keys, gap)
    item_spans = materialize(
        long_events.groupBy(*session_keys, "item").agg(
            F.min("place").alias("first"), F.max("place").alias("last")
        )
    )
    short_events = join_sessions(events, long_session_slots, keys, gap, "left_anti")
    step_aggs = {
        "steps": (
            lambda arrays: flatten(collect_list(arrays)),
            array(_build_step_struct()),
        )
    }
    short_sequences = materialize(
        sessionize(short_events, keys, gap, step_aggs).select(_build_sequence_column())
    )

    short_session_items = short_sequences.select(
        explode(array_distinct(flatten("sequence"))).alias("item")
    )
    item_counts = (
        short_session_items.union(item_spans.select("item")).groupBy("item").count()
    )
    frequent_items = materialize_lookup(
        item_counts.where(col("count") >= min_support_count)
    )
    compressed_sequences = _compress_sessions(
        long_events.select(*events.columns).join(frequent_items, "item", "left_semi"),
        item_spans.join(frequent_items, "item", "left_semi"),
        keys,
        gap,
    )
    return _run_prefixspan(
        short_sequences.union(materialize(compressed_sequences)), min_support_count
    )


def _build_step_struct() -> Column:
    return struct("place", array("item").alias("itemset"))


def _build_sequence_column() -> Column:
    """Convert a session's ``steps`` to the ordered array of itemsets that PrefixSpan expects."""
    return sort_array("steps")["itemset"].alias("sequence")


def _run_prefixspan(sequences: DataFrame, min_support_count: int) -> DataFrame:
    """Return patterns of two or more items found in at least ``min_support_count`` sequences."""
    sequences = sequences.where(size("sequence") > 1)
    flat_sequence = flatten("sequence").alias("sequence")
    num_sequences = sequences.count()
    if num_sequences < min_support_count:
        return sequences.select(
            flat_sequence, lit(0).cast("bigint").alias("sessions")
        ).limit(0)
    # PrefixSpan converts minSupport back to a count by rounding up.
    miner = PrefixSpan(
        minSupport=(min_support_count - 0.5) / num_sequences,
        maxPatternLength=MAX_PATTERN_LENGTH,
    )
    patterns = miner.findFrequentSequentialPatterns(sequences).where(
        size("sequence") > 1
    )
    return patterns.select(flat_sequence, col("freq").alias("sessions"))


def _compress_sessions(
    events: DataFrame, item_spans: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Compress each session into a ``sequence`` with the same patterns of up to four items.

    If a session contains ``a b c d``, the pattern also matches using the first ``a``, the first
    ``b`` after it, the last ``d`` and the last ``c`` before it. The session is therefore split
    after each item's first event and before its last, and each chunk keeps only its first and last
    event per item.
    """
    session_keys = [*keys, "start_time", "end_time"]
    order_key = col("place")
    boundaries = item_spans.groupBy(*session_keys).agg(
        collect_list("first").alias("firsts"), collect_list("last").alias("lasts")
    )
    chunk_index = size(
        F.filter("firsts", lambda boundary: boundary < order_key)
    ) + size(F.filter("lasts", lambda boundary: boundary <= order_key))
    compressed_events = (
        join_sessions(
            events,
            materialize_as_table(explode_session_slots(boundaries, gap)),
            keys,
            gap,
        )
        .withColumn("piece", chunk_index)
        .groupBy(*session_keys, "piece", "item")
        .agg(array_distinct(array(F.min(order_key), F.max(order_key))).alias("places"))
        .withColumn("place", explode("places"))
    )
    return (
        compressed_events.groupBy(*session_keys)
        .agg(collect_list(_build_step_struct()).alias("steps"))
        .select(_build_sequence_column())
    )

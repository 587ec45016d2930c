"""Data quality checks for rejected lines, corrupt files and gaps in server logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    last,
    lit,
    max_by,
    min_by,
    regexp_replace,
    sha2,
    shiftright,
    unhex,
    when,
)

from logwake.functions import grammar
from logwake.functions.measures import sum_if
from logwake.functions.times import DAY, MINUTE, period_index, seconds_between
from logwake.operators.ordered import with_running_aggregates
from logwake.operators.parsing import (
    inspect_lines,
    with_non_null_column,
    parse_status_events,
    filter_timestamped_requests,
)
from logwake.storage import materialize

# Low bits of the line id dropped at each merge level before the third and final per-file merge.
# No level sorts more than 2^24 rows per window partition, however the ids are distributed.
_MERGE_LEVEL_BITS = (16, 24)


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add a ``reason`` for lines that reports drop or that lack a valid timestamp; else null."""
    value = col("value")
    reason = (
        when(col("event_time").isNotNull(), lit(None))
        .when(col("valid"), "bad_time")
        .when(value.isNull() | value.rlike(r"\A[ \t]*+\z"), "empty")
        .when(grammar.has_trailing_text(), "trailing_text")
        .when(grammar.status_event_code() != "", "bad_fields")
        .otherwise("unreadable")
    )
    return inspect_lines(lines).select(*lines.columns, reason.alias("reason"))


def group_rejected_lines_by_shape(lines: DataFrame) -> DataFrame:
    """Group rejected lines by ``shape`` to distinguish log format changes from random corruption.

    A shape keeps spaces, tabs, quotes and brackets and replaces all other runs of text with ``x``.
    A format change yields one frequent shape, often from few servers; corruption yields many.
    """
    labelled = with_rejection_reason(lines).select(
        "server", "shipped_on", "reason", "value"
    )
    shape = regexp_replace("value", r'[^ \t"\[\]]+', "x").alias("shape")
    return (
        with_non_null_column(labelled, "reason", "reason")
        .groupBy("reason", shape)
        .agg(
            count("*").alias("lines"),
            count_distinct("server").alias("servers"),
            F.min("shipped_on").alias("first_shipped_on"),
            F.min("value").alias("example"),
        )
    )


def compare_parser_counts(lines: DataFrame) -> DataFrame:
    """Count the lines per status accepted by the strict parser, the loose parser, and both."""
    code = col("code")
    strict_code = when(grammar.is_request(), grammar.request_code_text())
    parsed = parse_status_events(lines.select("value", strict_code.alias("strict")))
    loose_code = when(col("timestamp").isNotNull(), code)
    pair_counts = parsed.groupBy("strict", loose_code.alias("loose")).count()

    exploded_code = explode(array_distinct(array_compact(array("strict", "loose"))))
    matches_strict = col("strict") == code
    matches_loose = col("loose") == code
    return (
        pair_counts.withColumn("code", exploded_code)
        .groupBy("code")
        .agg(
            sum_if(matches_strict, "count").alias("strict_count"),
            sum_if(matches_loose, "count").alias("loose_count"),
            sum_if(matches_strict & matches_loose, "count").alias("agreed"),
        )
    )


def audit_log_files(lines: DataFrame) -> DataFrame:
    """Count lines, requests, invalid timestamps, duplicates and time regressions per ``log_file``.

    To avoid sorting a whole file, each line starts as its own segment and adjacent segments are
    merged hierarchically until one remains. Duplicates are detected by a cryptographic digest, so
    the raw text is never shuffled.
    """
    event_time = col("event_time")
    segments = inspect_lines(lines).select(
        "log_file",
        col("line_id").alias("place"),
        lit(1).alias("lines"),
        col("valid").cast("int").alias("requests"),
        (col("valid") & event_time.isNull()).cast("int").alias("untimed"),
        *(
            event_time.alias(name)
            for name in ("first_time", "last_time", "opens_at", "closes_at")
        ),
        lit(0).alias("steps_back"),
    )
    for bits in _MERGE_LEVEL_BITS:
        segments = _merge_segments(
            segments.withColumn("parent", shiftright("place", bits))
        )
    file_stats = _merge_segments(segments.withColumn("parent", lit(0)))

    digests = lines.select("log_file", unhex(sha2("value", 224)).alias("digest"))
    duplicate_count = (count("digest") - count_distinct("digest")).alias("repeats")
    return file_stats.join(
        digests.groupBy("log_file").agg(duplicate_count), "log_file"
    ).select(
        "log_file",
        "lines",
        "requests",
        "untimed",
        "repeats",
        "first_time",
        "last_time",
        "steps_back",
    )


def server_silences(
    requests: DataFrame, threshold_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Find long gaps in each server's log and count the requests to other servers during each.

    Requests are bucketed into slots of ``threshold_seconds``. A longer gap must span slots, so only
    each slot's first and last timestamps are compared. Traffic to other servers is the difference
    of two running totals over all servers.
    """
    bucketed = filter_timestamped_requests(requests).withColumn(
        "slot", period_index("event_time", threshold_seconds)
    )
    subtotals = materialize(
        bucketed.withColumn("second", col("event_time"))
        .groupingSets([["server", "slot"], ["second"]], "server", "slot", "second")
        .agg(
            count("*").alias("requests"),
            F.min("event_time").alias("next_seen"),
            F.max("event_time").alias("slot_end"),
        )
    )
    server_window = Window.partitionBy("server").orderBy("slot")
    gaps = (
        subtotals.where(col("slot").isNotNull())
        .select(
            "server",
            lag("slot_end").over(server_window).alias("last_seen"),
            "next_seen",
        )
        .withColumn("silent_seconds", seconds_between("last_seen", "next_seen"))
        .where(col("silent_seconds") > threshold_seconds)
    )

    second = col("second")
    running_total = col("so_far")
    counts_per_second = subtotals.where(second.isNotNull()).select(second, "requests")
    totals = with_running_aggregates(
        counts_per_second,
        [],
        [second],
        period_index(second, DAY),
        sums={"so_far": col("requests")},
    )
    start_totals = totals.select(
        second.alias("last_seen"), running_total.alias("at_start")
    )
    end_totals = totals.select(
        second.alias("next_seen"), (running_total - col("requests")).alias("at_end")
    )
    requests_elsewhere = (col("at_end") - col("at_start")).alias("requests_elsewhere")
    gaps_with_totals = gaps.join(start_totals, "last_seen").join(
        end_totals, "next_seen"
    )
    return gaps_with_totals.select(*gaps.columns, requests_elsewhere)


def _merge_segments(segments: DataFrame) -> DataFrame:
    """Merge each file's segments by ``parent``, counting time regressions at segment boundaries."""
    parent_window = Window.partitionBy("log_file", "parent").orderBy("place")
    preceding_window = parent_window.rowsBetween(Window.unboundedPreceding, -1)
    is_out_of_order = col("opens_at") < last("closes_at", ignorenulls=True).over(
        preceding_window
    )
    timestamped_position = when(col("opens_at").isNotNull(), col("place"))
    return (
        segments.withColumn("at_seam", is_out_of_order)
        .groupBy("log_file", "parent")
        .agg(
            *(F.sum(name).alias(name) for name in ("lines", "requests", "untimed")),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            min_by("opens_at", timestamped_position).alias("opens_at"),
            max_by("closes_at", timestamped_position).alias("closes_at"),
            (F.sum("steps_back") + count_if("at_seam")).alias("steps_back"),
        )
        .withColumnRenamed("parent", "place")
    )

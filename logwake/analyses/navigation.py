"""Clickstream analysis of how visitors navigate between pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    shiftright,
    size,
    when,
)

from logwake.analyses.site import HOME_PATH, SESSION_GAP_SECONDS, filter_page_views
from logwake.functions.times import HOUR, period_index, seconds_between
from logwake.functions.urls import path_to_route
from logwake.operators import graphs
from logwake.operators.joins import materialize_lookup
from logwake.operators.ordered import sort_key, split_skewed_keys, with_lag_lead
from logwake.operators.sequences import mine_frequent_sequences
from logwake.storage import materialize

# Views with the same IP and second are split into blocks of 2^N line ids, to limit skew from a
# stuck clock or a replayed line.
_LINE_BLOCK_BITS = 16


def build_visit_steps(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Annotate each page view with its navigation context within the visit.

    ``is_entrance`` marks a visit's first view. ``next_path`` and ``seconds_on_page`` describe the
    transition to the next view, and are null for the last.
    """
    order_cols = ["event_time", "line_id"]
    blocks = [
        ["event_time", shiftright("line_id", _LINE_BLOCK_BITS)],
        [period_index("event_time", HOUR)],
    ]
    lag_lead_cols = {"previous": ["event_time"], "following": ["event_time", "path"]}
    regular_views, skewed_views = split_skewed_keys(
        filter_page_views(requests).select("ip", *order_cols, "path"), "ip"
    )
    views = with_lag_lead(regular_views, ["ip"], order_cols, [], **lag_lead_cols).union(
        with_lag_lead(skewed_views, ["ip"], order_cols, blocks, **lag_lead_cols)
    )
    gap_before = seconds_between("previous_event_time", "event_time")
    gap_after = seconds_between("event_time", "next_event_time")
    return views.select(
        "ip",
        "path",
        coalesce(gap_before > gap_seconds, lit(True)).alias("is_entrance"),
        when(gap_after <= gap_seconds, col("next_path")).alias("next_path"),
        when(gap_after <= gap_seconds, gap_after).alias("seconds_on_page"),
    )


def page_engagement(requests: DataFrame) -> DataFrame:
    """Compute views, distinct IPs, entrances, exits, bounces and mean time on page per path."""
    is_exit = isnull("next_path")
    return (
        build_visit_steps(requests)
        .groupBy("path")
        .agg(
            count("*").alias("views"),
            count_distinct("ip").alias("ips"),
            count_if("is_entrance").alias("entrances"),
            count_if(is_exit).alias("exits"),
            count_if(col("is_entrance") & is_exit).alias("bounces"),
            avg("seconds_on_page").alias("mean_seconds"),
        )
    )


def count_page_transitions(requests: DataFrame) -> DataFrame:
    """Count within-visit transitions and distinct IPs for each ordered pair of different pages."""
    transitions = build_visit_steps(requests).where(col("path") != col("next_path"))
    counts = transitions.groupBy(
        col("path").alias("source"), col("next_path").alias("target")
    ).agg(count("*").alias("moves"), count_distinct("ip").alias("ips"))
    return _with_transition_probability(materialize(counts)).toDF(
        "from_path", "to_path", "moves", "ips", "share"
    )


def compute_page_rank(
    requests: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for every viewed path, weighting edges by transition count."""
    pages, transitions = _build_site_graph(requests)
    return graphs.page_rank(
        pages, _with_transition_probability(transitions), iterations, damping
    ).toDF("path", "score")


def compute_click_depth(requests: DataFrame, home_path: str = HOME_PATH) -> DataFrame:
    """Find the fewest observed transitions from the home page to each path; null if unreachable."""
    pages, transitions = _build_site_graph(requests)
    distances = graphs.shortest_paths(
        pages.where(col("node") == home_path), transitions
    )
    return pages.join(distances, "node", "left").toDF("path", "depth", "via_path")


def find_frequent_journeys(
    requests: DataFrame, min_share: float = 0.01, min_visits: int = 2
) -> DataFrame:
    """Mine frequent sequences of two to four routes within visits, not necessarily contiguous."""
    patterns = mine_frequent_sequences(
        filter_page_views(requests),
        ["ip"],
        SESSION_GAP_SECONDS,
        sort_key("event_time", "line_id"),
        path_to_route("path"),
        min_share=min_share,
        min_sessions=min_visits,
    )
    return patterns.select(
        array_join("sequence", " ").alias("journey"),
        size("sequence").alias("length"),
        col("sessions").alias("visits"),
    )


def _build_site_graph(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the nodes (viewed pages) and edges (transition counts) in one pass over the log."""
    target = nullif(col("next_path"), col("path")).alias("target")
    steps = build_visit_steps(requests).groupBy(col("path").alias("source"), target)
    counts = materialize(steps.agg(count("*").alias("moves")))
    pages = counts.select(col("source").alias("node")).distinct()
    return pages, counts.where(isnotnull("target"))


def _with_transition_probability(transitions: DataFrame) -> DataFrame:
    """Add each edge's share of its source's transitions, using a join so hot keys can be split."""
    totals = transitions.groupBy("source").agg(F.sum("moves").alias("total"))
    share = (col("moves") / col("total")).alias("share")
    return transitions.join(materialize_lookup(totals), "source").select(
        *transitions.columns, share
    )

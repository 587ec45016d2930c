"""Shopping basket conversion and abandonment by product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    substr,
    when,
)

from logwake.analyses.site import (
    ADD_TO_BASKET_PATH,
    BASKET_ITEM_PREFIX,
    PAYMENT_PATH,
    SESSION_GAP_SECONDS,
    matches_endpoint,
)
from logwake.functions.measures import is_server_error
from logwake.functions.times import MINUTE, period_index
from logwake.functions.urls import extract_query_parameter, extract_path
from logwake.operators.ordered import sort_key, with_running_aggregates
from logwake.operators.parsing import filter_timestamped_requests
from logwake.operators.sessions import join_sessions, explode_session_slots, sessionize


def basket_outcomes(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count adds per product, and how many were bought, removed or abandoned in their session.

    The first payment or removal after an add determines its outcome. To avoid a self-join, the
    next event of each kind is backfilled onto the add and counts only if it is in the same session.
    """
    position = sort_key("event_time", "line_id")
    session_aggs = {
        "last": (F.max, position),
        "last_failure": (F.max, when(is_server_error(), position)),
    }
    sessions = explode_session_slots(
        sessionize(
            filter_timestamped_requests(requests), ["ip"], gap_seconds, session_aggs
        ),
        gap_seconds,
    )

    events = _with_next_event_position(
        _select_basket_events(requests, position), ["ip"], "payment"
    )
    events = _with_next_event_position(
        events.where("kind != 'payment'"), ["ip", "product"], "removal"
    )
    adds = join_sessions(events.where("kind = 'add'"), sessions, ["ip"], gap_seconds)

    outcome_position = least("payment", "removal")
    is_resolved = coalesce(outcome_position <= col("last"), lit(False))
    has_later_failure = col("last_failure") > col("place")
    return adds.groupBy("product").agg(
        count("*").alias("adds"),
        count_if(is_resolved & (outcome_position == col("payment"))).alias("bought"),
        count_if(is_resolved & (outcome_position == col("removal"))).alias("removed"),
        count_if(~is_resolved).alias("abandoned"),
        count_if(~is_resolved & has_later_failure).alias("abandoned_after_failure"),
    )


def _select_basket_events(requests: DataFrame, position: Column) -> DataFrame:
    """Select successful payments, and successful adds and removals with their ``product``."""
    is_add = matches_endpoint("POST", ADD_TO_BASKET_PATH)
    is_payment = matches_endpoint("POST", PAYMENT_PATH) & (col("code") == 200)
    is_removal = (col("method") == "DELETE") & col("url").startswith(BASKET_ITEM_PREFIX)
    removed_product = substr(extract_path("url"), lit(len(BASKET_ITEM_PREFIX) + 1))
    basket_requests = requests.where(
        (is_add | is_payment | is_removal) & col("code").between(200, 299)
    )
    events = filter_timestamped_requests(basket_requests).select(
        "ip",
        "event_time",
        position.alias("place"),
        when(is_add, "add")
        .when(is_payment, "payment")
        .otherwise("removal")
        .alias("kind"),
        when(is_add, extract_query_parameter(col("url"), "id"))
        .when(is_removal, removed_product)
        .alias("product"),
    )
    return events.where((col("kind") == "payment") | col("product").rlike(r"\A\d+\z"))


def _with_next_event_position(
    events: DataFrame, keys: list[str], kind: str
) -> DataFrame:
    """Add a column named after ``kind`` with the position of the next such event for each key."""
    negated_position = when(col("kind") == kind, -col("place"))
    block = -period_index("event_time", 10 * MINUTE)
    backfilled = with_running_aggregates(
        events, keys, [desc("place")], block, maxima={kind: negated_position}
    )
    return backfilled.withColumn(kind, -col(kind))

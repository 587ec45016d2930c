"""Incident detection: runs of consecutive minutes with a high server error count and rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    floor,
    isnotnull,
    lit,
    timestamp_seconds,
    when,
)

from logwake.functions.measures import is_server_error, sum_if
from logwake.functions.times import DAY, MINUTE, period_index
from logwake.functions.urls import extract_path, path_to_route
from logwake.operators.joins import materialize_lookup
from logwake.operators.ordered import with_running_aggregates
from logwake.operators.parsing import filter_timestamped_requests
from logwake.operators.ranking import top_per_group
from logwake.storage import materialize, materialize_with_metrics

# A minute is part of an incident if it meets both the failure count and percentage thresholds.
MIN_FAILURES = 3
MIN_PERCENT = 20


def detect_error_incidents(
    requests: DataFrame,
    min_failures: int = MIN_FAILURES,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Return one row per incident, with its time range, totals and number of affected IPs."""
    minute = col("minute")
    is_failure = isnotnull("ip_hit")
    affected_ip = when(is_server_error(), col("ip")).alias("ip_hit")
    counts = materialize(_with_minute(requests).groupBy(minute, affected_ip).count())
    totals = [
        F.sum("count").alias("requests"),
        sum_if(is_failure, "count").alias("failures"),
    ]
    incident_minutes = _find_incident_minutes(
        counts.groupBy(minute).agg(*totals), min_failures, min_percent
    )
    incidents = counts.join(incident_minutes, "minute").groupBy("incident")
    return incidents.agg(
        timestamp_seconds(F.min(minute) * MINUTE).alias("start_time"),
        timestamp_seconds((F.max(minute) + 1) * MINUTE).alias("end_time"),
        *totals,
        F.max("failures").alias("peak_failures"),
        count_distinct("ip_hit").alias("ips_hit"),
    ).drop("incident")


def find_root_cause_candidates(
    requests: DataFrame,
    min_failures: int = MIN_FAILURES,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Find the server and route most overrepresented in each incident's failures.

    Candidates are ranked by their share of the incident's failures minus their baseline share of
    all requests (``usual_share``), which controls for traffic volume. Traffic during the incident
    is a poor baseline because clients retry failed requests. Ties are broken by name, ascending.
    """
    dimensions = create_map(
        lit("server"), "server", lit("route"), path_to_route(extract_path("url"))
    )
    is_server_row = col("kind") == "server"
    counts, metrics = materialize_with_metrics(
        _with_minute(requests)
        .select("minute", "code", explode(dimensions).alias("kind", "suspect"))
        .groupBy("minute", "kind", "suspect")
        .agg(
            count("*").alias("requests"), count_if(is_server_error()).alias("failures")
        ),
        total=sum_if(is_server_row, "requests"),
    )
    sums = {name: F.sum(name).alias(name) for name in ("requests", "failures")}
    minute_counts = counts.where(is_server_row).groupBy("minute").agg(*sums.values())
    incident_minutes = _find_incident_minutes(minute_counts, min_failures, min_percent)
    incidents = incident_minutes.groupBy("incident").agg(
        timestamp_seconds(F.min("minute") * MINUTE).alias("start_time"),
        F.sum("failures").alias("all_failures"),
    )
    baseline = counts.groupBy("kind", "suspect").agg(
        (F.sum("requests") / metrics.total).alias("usual_share")
    )
    candidates = (
        counts.where(col("failures") > 0)
        .join(incident_minutes.select("minute", "incident"), "minute")
        .groupBy("incident", "kind", "suspect")
        .agg(sums["failures"])
        .join(baseline, ["kind", "suspect"])
        .join(materialize_lookup(incidents), "incident")
        .withColumn("failure_share", col("failures") / col("all_failures"))
        .select(
            "start_time", "kind", "suspect", "failures", "failure_share", "usual_share"
        )
    )
    excess_share = col("failure_share") - col("usual_share")
    top_candidates = top_per_group(
        candidates, ["start_time", "kind"], [excess_share.desc(), "suspect"], 1
    )
    return top_candidates.drop("position")


def _with_minute(requests: DataFrame) -> DataFrame:
    return filter_timestamped_requests(requests).withColumn(
        "minute", period_index("event_time", MINUTE)
    )


def _find_incident_minutes(
    minute_counts: DataFrame, min_failures: int, min_percent: int
) -> DataFrame:
    """Build a lookup of the minutes that meet both thresholds, each with its ``incident`` id."""
    minute = col("minute")
    failures = col("failures")
    meets_thresholds = (failures >= min_failures) & (
        failures * 100 >= col("requests") * min_percent
    )
    day = floor(minute / (DAY // MINUTE))
    numbered = with_running_aggregates(
        minute_counts.where(meets_thresholds),
        [],
        [minute],
        day,
        sums={"number": lit(1)},
    )
    # Gaps and islands: minute minus row number is constant across consecutive minutes.
    incident_id = (minute - col("number")).alias("incident")
    return materialize_lookup(numbered.select(minute, failures, incident_id))

"""Plans for historical analysis of site errors and failures."""

from pyspark.sql import DataFrame, SparkSession

from logwake.analyses import incidents, releases, reliability
from logwake.analyses.windows import count_per_window
from logwake.operators.parsing import parse_error_events
from logwake.plans.inputs import read_log_lines, read_log_requests
from logwake.plans.terms import (
    IS_FAILURE,
    COMMON_CTES,
    period_start_sql,
    epoch_to_timestamp_sql,
)
from logwake.sources.tables import read_table


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 404 or 500 spikes in ten-second windows against a trailing five-minute baseline."""
    return reliability.detect_error_spikes(
        count_per_window(parse_error_events(read_log_lines(spark, data_dir)))
    )


ERROR_SPIKES_SQL = f"""{COMMON_CTES}
SELECT start_time, end_time, code, count, earlier / 30 AS baseline
FROM (
    SELECT *, coalesce(sum(count) OVER (
        PARTITION BY code ORDER BY win RANGE BETWEEN 300 PRECEDING AND 1 PRECEDING), 0) AS earlier
    FROM error_counts)
WHERE count >= 5 AND count * 10 > earlier"""


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive minutes with a high server failure rate into incidents."""
    return incidents.detect_error_incidents(read_log_requests(spark, data_dir))


_INCIDENT_CTES = f"""{COMMON_CTES},
marked AS (
    SELECT server, route, {period_start_sql("sec", 60)} AS minute, if({IS_FAILURE}, ip, NULL) AS hit
    FROM routed WHERE sec IS NOT NULL),
bad AS (
    SELECT minute, count(hit) AS n, minute - 60 * row_number() OVER (ORDER BY minute) AS incident
    FROM marked GROUP BY minute HAVING n >= 3 AND n * 5 >= count(*))"""

ERROR_INCIDENTS_SQL = f"""{_INCIDENT_CTES}
SELECT {epoch_to_timestamp_sql("min(minute)")} AS start_time, {epoch_to_timestamp_sql("max(minute) + 60")} AS end_time,
    count(*) AS requests, count(hit) AS failures, max(n) AS peak_failures,
    count(DISTINCT hit) AS ips_hit
FROM marked JOIN bad USING (minute) GROUP BY incident"""


def incident_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the server and route that are the top root cause candidates for each incident."""
    return incidents.find_root_cause_candidates(read_log_requests(spark, data_dir))


INCIDENT_SUSPECTS_SQL = f"""{_INCIDENT_CTES},
named AS (
    SELECT *,
        count(*) OVER (PARTITION BY kind, suspect) / count(*) OVER (PARTITION BY kind) AS usual
    FROM (
        SELECT minute, hit, unnest(['server', 'route']) AS kind, unnest([server, route]) AS suspect
        FROM marked)),
dated AS (SELECT minute, min(minute) OVER (PARTITION BY incident) AS since FROM bad),
shares AS (
    SELECT {epoch_to_timestamp_sql("since")} AS start_time, kind, suspect, count(*) AS failures,
        count(*) / sum(count(*)) OVER (PARTITION BY since, kind) AS failure_share,
        usual AS usual_share
    FROM named JOIN dated USING (minute) WHERE hit IS NOT NULL GROUP BY since, kind, suspect, usual)
FROM shares QUALIFY row_number() OVER (
    PARTITION BY start_time, kind ORDER BY failure_share - usual_share DESC, suspect) = 1"""


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day availability per server."""
    return reliability.compute_daily_availability(read_log_requests(spark, data_dir))


DAILY_AVAILABILITY_SQL = f"""{COMMON_CTES}
SELECT *, (requests - failures) / requests AS availability,
    sum(requests - failures) OVER trailing_week / sum(requests) OVER trailing_week
        AS availability_7d
FROM (
    SELECT server, log_date, count(*) AS requests, count(*) FILTER ({IS_FAILURE}) AS failures
    FROM timed GROUP BY ALL)
WINDOW trailing_week AS (PARTITION BY server ORDER BY log_date RANGE INTERVAL 6 DAYS PRECEDING)"""


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute burn rates and alerts for an error budget of 1% of requests."""
    return reliability.compute_error_budget_burn(read_log_requests(spark, data_dir))


def _build_burn_rate_sql(minutes: int) -> str:
    window_spec = (
        f"(ORDER BY start_time RANGE INTERVAL {minutes - 5} MINUTES PRECEDING)"
    )
    return f"sum(failures) OVER {window_spec} / sum(requests) OVER {window_spec} / 0.01"


ERROR_BUDGET_BURN_SQL = f"""{COMMON_CTES},
counted AS (
    SELECT {epoch_to_timestamp_sql(period_start_sql("sec", 300))} AS start_time, count(*) AS requests,
        count(*) FILTER ({IS_FAILURE}) AS failures
    FROM timed GROUP BY ALL)
SELECT *, {_build_burn_rate_sql(5)} AS burn_5m, {_build_burn_rate_sql(30)} AS burn_30m, {_build_burn_rate_sql(60)} AS burn_1h,
    {_build_burn_rate_sql(360)} AS burn_6h,
    CASE WHEN burn_1h > 14.4 AND burn_5m > 14.4 THEN 'fast'
        WHEN burn_6h > 6 AND burn_30m > 6 THEN 'slow' END AS alert
FROM counted"""


def server_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a server's failure rate was significantly above that of its peers."""
    return reliability.detect_server_outliers(read_log_requests(spark, data_dir))


SERVER_OUTLIERS_SQL = f"""{COMMON_CTES},
hourly AS (
    SELECT server, {epoch_to_timestamp_sql(period_start_sql("sec", 3600))} AS start_time, count(*) AS requests,
        count(*) FILTER ({IS_FAILURE}) AS failures
    FROM timed GROUP BY ALL),
compared AS (
    SELECT own.*, sum(peer.requests) AS others, sum(peer.failures) AS others_failed
    FROM hourly AS own JOIN hourly AS peer USING (start_time)
    WHERE own.server <> peer.server GROUP BY ALL)
SELECT server, start_time, requests, failures, failures / requests AS failure_rate,
    others_failed / others AS peer_failure_rate,
    (failure_rate - peer_failure_rate)
        / sqrt(pooled * (1 - pooled) * ((requests + others) / requests / others)) AS score
FROM (SELECT *, (failures + others_failed) / (requests + others) AS pooled FROM compared)
WHERE failures >= 3 AND pooled < 1 AND score >= 3"""


def errors_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate of each software build."""
    releases_df = read_table(spark, data_dir, "releases")
    return releases.count_errors_by_release(
        read_log_requests(spark, data_dir), releases_df
    )


ERRORS_BY_RELEASE_SQL = f"""{COMMON_CTES},
attributed AS (
    SELECT t.server, code, build
    FROM timed AS t LEFT JOIN releases AS r
        ON r.server = t.server AND epoch_us(released_at) <= sec * 1000000
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY released_at DESC, release_id DESC) = 1)
SELECT build, count(*) AS requests, count(*) FILTER ({IS_FAILURE}) AS failures,
    count(*) FILTER ({IS_FAILURE}) / count(*) AS failure_rate, count(DISTINCT server) AS servers
FROM attributed GROUP BY build"""


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths that currently return 404, with when they broke and their last success, if any."""
    return reliability.broken_links(read_log_requests(spark, data_dir))


BROKEN_LINKS_SQL = f"""{COMMON_CTES}
SELECT path, last_ok, min(event_time) AS broken_since, count(*) AS misses, count(DISTINCT ip) AS ips
FROM (
    SELECT *, max(event_time) FILTER (code IN (200, 304)) OVER (PARTITION BY path) AS last_ok
    FROM timed WHERE method = 'GET')
WHERE code = 404 AND coalesce(event_time > last_ok, true) GROUP BY path, last_ok"""


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 500 error with the outcome of the client's retry within a minute, if any."""
    return reliability.retry_outcomes(read_log_requests(spark, data_dir))


RETRY_OUTCOMES_SQL = f"""{COMMON_CTES}
SELECT f.line_id, r.line_id AS retry_line_id, r.code AS retry_code,
    (r.sec - f.sec)::INT AS wait_seconds
FROM (FROM timed WHERE code = 500) AS f LEFT JOIN timed AS r
    ON r.ip = f.ip AND r.method = f.method AND r.url = f.url
    AND r.sec > f.sec AND r.sec <= f.sec + 60
QUALIFY row_number() OVER (PARTITION BY f.line_id ORDER BY r.sec, r.line_id) = 1"""

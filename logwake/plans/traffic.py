"""Plans that aggregate traffic by time, server, endpoint and network."""

from pyspark.sql import DataFrame, SparkSession

from logwake.analyses import networks, traffic
from logwake.plans.inputs import read_log_requests
from logwake.plans.terms import (
    TOTAL_BYTES,
    IS_ERROR,
    COMMON_CTES,
    period_start_sql,
    epoch_to_timestamp_sql,
)
from logwake.sources.tables import read_table


def arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count for each active second and the gap since the previous one."""
    return traffic.arrival_gaps(read_log_requests(spark, data_dir))


ARRIVAL_GAPS_SQL = f"""{COMMON_CTES}
SELECT event_time, count(*) AS requests, sec - lag(sec) OVER (ORDER BY sec) AS gap_seconds
FROM timed GROUP BY event_time, sec"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests, distinct IPs and bytes by date, server and status class, with subtotals."""
    return traffic.traffic_rollup(read_log_requests(spark, data_dir))


TRAFFIC_ROLLUP_SQL = f"""{COMMON_CTES}
SELECT (3 - bit_count(grouping(log_date, server, status_class)))::INT AS level,
    log_date, server, status_class,
    count(*) AS requests, count(DISTINCT ip) AS ips, {TOTAL_BYTES} AS bytes
FROM (SELECT *, code // 100 AS status_class FROM timed)
GROUP BY ROLLUP (log_date, server, status_class) HAVING count(*) > 0"""


def traffic_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled per-minute traffic time series with a 15-minute moving average."""
    return traffic.traffic_per_minute(read_log_requests(spark, data_dir))


TRAFFIC_PER_MINUTE_SQL = f"""{COMMON_CTES},
grid AS (
    SELECT midnight + 60 * step AS minute
    FROM (SELECT DISTINCT {period_start_sql("sec", 86400)} AS midnight FROM timed), range(1440) AS r(step))
SELECT {epoch_to_timestamp_sql("minute")} AS start_time, count(sec) AS requests,
    count(*) FILTER ({IS_ERROR}) AS errors, {TOTAL_BYTES} AS bytes,
    sum(count(sec)) OVER (ORDER BY minute RANGE 840 PRECEDING) / 15 AS moving_average
FROM grid LEFT JOIN timed ON {period_start_sql("sec", 60)} = minute GROUP BY minute"""


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic, status classes and bytes per endpoint, normalizing numeric IDs in paths."""
    return traffic.compute_endpoint_health(read_log_requests(spark, data_dir))


ENDPOINT_HEALTH_SQL = f"""{COMMON_CTES}
SELECT route, method, count(*) AS requests, count(DISTINCT ip) AS ips,
    count(*) FILTER (code // 100 = 2) AS status_2xx,
    count(*) FILTER (code // 100 = 3) AS status_3xx,
    count(*) FILTER (code // 100 = 4) AS status_4xx,
    count(*) FILTER (code // 100 = 5) AS status_5xx,
    count(*) FILTER ({IS_ERROR}) / count(*) AS error_rate, {TOTAL_BYTES} AS bytes
FROM routed GROUP BY route, method"""


def size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact response size percentiles for each status code."""
    return traffic.compute_size_percentiles(read_log_requests(spark, data_dir))


SIZE_PERCENTILES_SQL = f"""{COMMON_CTES}
SELECT code, n AS responses, sizes[1] AS min_size, sizes[(50 * n + 99) // 100] AS p50,
    sizes[(95 * n + 99) // 100] AS p95, sizes[(99 * n + 99) // 100] AS p99, sizes[n] AS max_size,
    mean_size
FROM (
    SELECT code, count(*) AS n, list(size ORDER BY size) AS sizes, avg(size) AS mean_size
    FROM requests WHERE size IS NOT NULL GROUP BY code)"""


def server_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's daily peak requests per second and p95 bytes per five-minute window."""
    return traffic.server_peak_load(read_log_requests(spark, data_dir))


SERVER_PEAK_LOAD_SQL = f"""{COMMON_CTES},
peaks AS (
    SELECT server, log_date, (sum(count(*)) OVER daily)::BIGINT AS requests,
        event_time AS peak_time, count(*) AS peak_requests
    FROM timed GROUP BY server, log_date, event_time
    WINDOW daily AS (PARTITION BY server, log_date)
    QUALIFY row_number() OVER (daily ORDER BY count(*) DESC, event_time) = 1),
billed AS (
    SELECT server, log_date, {TOTAL_BYTES} AS bytes
    FROM timed GROUP BY server, log_date, {period_start_sql("sec", 300)}
    QUALIFY row_number() OVER (PARTITION BY server, log_date ORDER BY bytes DESC) = 288 - 274 + 1)
SELECT peaks.*, coalesce(bytes, 0) AS p95_bytes
FROM peaks LEFT JOIN billed USING (server, log_date)"""


def cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the requests and bytes a reverse proxy cache would save per route at several TTLs."""
    return traffic.estimate_cache_savings(read_log_requests(spark, data_dir))


CACHE_SAVINGS_SQL = f"""{COMMON_CTES},
served AS (
    SELECT route, lifetime_seconds, size, row_number() OVER (
        PARTITION BY url, lifetime_seconds, floor(sec / lifetime_seconds) ORDER BY size DESC
    ) > 1 AS is_hit
    FROM routed, unnest([60, 600, 3600, 86400]) AS choices(lifetime_seconds)
    WHERE sec IS NOT NULL AND method = 'GET' AND code = 200)
SELECT route, lifetime_seconds, count(*) AS requests, {TOTAL_BYTES} AS bytes,
    count(*) FILTER (is_hit) AS hits, hits / count(*) AS hit_rate,
    coalesce(sum(size) FILTER (is_hit), 0)::BIGINT AS saved_bytes
FROM served GROUP BY route, lifetime_seconds"""


def traffic_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests and errors by registered CIDR block, using longest-prefix matching."""
    networks_df = read_table(spark, data_dir, "networks")
    return networks.traffic_by_network(read_log_requests(spark, data_dir), networks_df)


TRAFFIC_BY_NETWORK_SQL = rf"""{COMMON_CTES},
numbers AS (
    SELECT text, octets[1] * 16777216 + octets[2] * 65536 + octets[3] * 256 + octets[4] AS number
    FROM (
        SELECT text, TRY_CAST(string_split(text, '.') AS BIGINT[]) AS octets
        FROM (SELECT ip AS text FROM requests UNION SELECT split_part(cidr, '/', 1) FROM networks)
        WHERE regexp_full_match(text, '\d\d?\d?(\.\d\d?\d?){{3}}'))
    WHERE list_max(octets) <= 255),
blocks AS (
    SELECT networks.*, (2 ** (32 - TRY_CAST(split_part(cidr, '/', 2) AS UTINYINT)))::BIGINT AS span,
        number // span * span AS low
    FROM networks JOIN numbers ON text = split_part(cidr, '/', 1)
    WHERE regexp_full_match(cidr, '[^/]*/([0-2]?\d|3[0-2])')),
homes AS (
    SELECT text AS ip, network_id, cidr, owner_name
    FROM numbers JOIN blocks ON number >= low AND number < low + span
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY span, network_id) = 1)
SELECT network_id, cidr, owner_name, count(*) AS requests, count(DISTINCT ip) AS ips,
    count(*) FILTER ({IS_ERROR}) AS errors
FROM requests LEFT JOIN homes USING (ip) GROUP BY ALL"""

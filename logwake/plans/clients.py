"""Plans for client IP rankings, profiles, audience metrics and abuse detection."""

from pyspark.sql import DataFrame, SparkSession

from logwake.analyses import clients, identity, security
from logwake.plans.inputs import read_log_requests
from logwake.plans.terms import (
    TOTAL_BYTES,
    IS_ERROR,
    COMMON_CTES,
    period_start_sql,
    epoch_to_timestamp_sql,
)


def daily_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten IPs per day, with their traffic share and previous-day request count."""
    return clients.get_daily_top_ips(read_log_requests(spark, data_dir))


DAILY_TOP_IPS_SQL = f"""{COMMON_CTES},
daily AS (SELECT log_date, ip, count(*) AS count FROM timed GROUP BY ALL)
SELECT d.log_date,
    (row_number() OVER (PARTITION BY d.log_date ORDER BY d.count DESC, d.ip))::INT AS position,
    d.ip, d.count, d.count / sum(d.count) OVER (PARTITION BY d.log_date) AS share,
    coalesce(p.count, 0) AS previous_count
FROM daily AS d LEFT JOIN daily AS p ON p.ip = d.ip AND p.log_date = d.log_date - 1
QUALIFY position <= 10"""


def client_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all IPs by request count, with their cumulative share of traffic."""
    return clients.compute_client_concentration(read_log_requests(spark, data_dir))


CLIENT_CONCENTRATION_SQL = f"""{COMMON_CTES}
SELECT ip, count(*) AS count, row_number() OVER ranking AS position,
    sum(count(*)) OVER ranking / sum(count(*)) OVER () AS cumulative_share
FROM requests GROUP BY ip WINDOW ranking AS (ORDER BY count(*) DESC, ip)"""


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build behavioural profiles with one row per IP."""
    return clients.build_client_profiles(read_log_requests(spark, data_dir))


CLIENT_PROFILES_SQL = f"""{COMMON_CTES}
SELECT ip, count(*) AS requests, count(*) FILTER ({IS_ERROR}) AS errors, {TOTAL_BYTES} AS bytes,
    count(DISTINCT path) AS paths, count(DISTINCT nullif("user", '-')) AS users,
    first(path ORDER BY uses DESC, path) AS top_path,
    min(event_time) AS first_seen, max(event_time) AS last_seen,
    count(DISTINCT log_date) AS active_days
FROM (SELECT *, count(*) OVER (PARTITION BY ip, path) AS uses FROM requests) GROUP BY ip"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of IPs grouped by first-seen date."""
    return clients.retention_cohorts(read_log_requests(spark, data_dir))


RETENTION_COHORTS_SQL = f"""{COMMON_CTES},
members AS (
    SELECT ip, min(log_date) AS cohort_date,
        count(*) OVER (PARTITION BY min(log_date)) AS cohort_size
    FROM timed GROUP BY ip)
SELECT cohort_date, (log_date - cohort_date)::INT AS days_later, count(DISTINCT ip) AS active_ips,
    cohort_size, count(DISTINCT ip) / cohort_size AS retention
FROM timed JOIN members USING (ip) GROUP BY cohort_date, log_date, cohort_size"""


def active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily active, new, churned and weekly active IPs."""
    return clients.active_clients(read_log_requests(spark, data_dir))


ACTIVE_CLIENTS_SQL = f"""{COMMON_CTES},
ages AS (
    SELECT d.log_date, ip, list(d.log_date - a.log_date) AS ages
    FROM (SELECT DISTINCT log_date FROM timed) AS d
    JOIN (SELECT DISTINCT log_date, ip FROM timed) AS a ON a.log_date <= d.log_date GROUP BY ALL)
SELECT log_date, count(*) FILTER (list_min(ages) = 0) AS daily_ips,
    count(*) FILTER (list_max(ages) = 0) AS new_ips,
    count(*) FILTER (list_min(ages) = 1) AS lost_ips,
    count(*) FILTER (list_min(ages) <= 6) AS weekly_ips
FROM ages GROUP BY log_date"""


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IPs into visitor identities based on shared accounts."""
    return identity.build_identity_clusters(read_log_requests(spark, data_dir))


IDENTITY_CLUSTERS_SQL = f"""{COMMON_CTES},
logins AS (
    FROM (SELECT DISTINCT ip, "user" AS account FROM requests WHERE "user" <> '-')
    QUALIFY count(*) OVER (PARTITION BY ip) <= 10),
links AS (
    SELECT DISTINCT a.ip AS near, b.ip AS far FROM logins AS a JOIN logins AS b USING (account)),
reach(ip, other) AS (
    SELECT DISTINCT ip, ip FROM requests UNION SELECT ip, far FROM reach JOIN links ON other = near)
SELECT ip, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_ips,
    (sum(n) OVER (PARTITION BY cluster))::BIGINT AS cluster_requests
FROM (SELECT ip, min(other) AS cluster FROM reach GROUP BY ip)
JOIN (SELECT ip, count(*) AS n FROM requests GROUP BY ip) USING (ip)"""


def rate_limit_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IPs that would exceed a rate limit of 30 requests per sliding 60-second window."""
    return security.detect_rate_limit_violations(read_log_requests(spark, data_dir))


RATE_LIMIT_OFFENDERS_SQL = f"""{COMMON_CTES}
SELECT ip, count(*) AS over_limit, min(event_time) AS first_time, max(recent) AS peak_load,
    first(event_time ORDER BY recent DESC, sec) AS peak_time
FROM (
    SELECT *, count(*) OVER (PARTITION BY ip ORDER BY sec RANGE 59 PRECEDING) AS recent FROM timed)
WHERE recent > 30 GROUP BY ip"""


def signin_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect five or more consecutive failed sign-ins and flag whether a success followed."""
    return security.detect_signin_attacks(read_log_requests(spark, data_dir))


SIGNIN_ATTACKS_SQL = f"""{COMMON_CTES},
attempts AS (
    SELECT *, coalesce(lag(code) OVER w = 401 AND sec - lag(sec) OVER w <= 300, false) AS continues,
        coalesce(lead(code) OVER w = 200 AND lead(sec) OVER w - sec <= 300, false) AS before_success
    FROM timed WHERE method = 'POST' AND path = '/account/signin' AND code IN (200, 401)
    WINDOW w AS (PARTITION BY ip ORDER BY sec, line_id))
SELECT ip, first(line_id ORDER BY sec, line_id) AS first_line_id, min(event_time) AS start_time,
    max(event_time) AS end_time, count(*) AS refusals, bool_or(before_success) AS broke_in
FROM (
    SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY ip ORDER BY sec, line_id) AS run
    FROM attempts WHERE code = 401)
GROUP BY ip, run HAVING count(*) >= 5"""


def path_scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IPs that probe many missing or forbidden paths within an hour."""
    return security.detect_path_scanners(read_log_requests(spark, data_dir))


PATH_SCANNERS_SQL = f"""{COMMON_CTES},
marked AS (
    SELECT ip, {epoch_to_timestamp_sql(period_start_sql("sec", 3600))} AS start_time,
        if(code IN (403, 404), path, NULL) AS probe
    FROM timed)
SELECT ip, start_time, count(*) AS requests, count(probe) AS probes, count(DISTINCT probe) AS paths,
    first(probe ORDER BY uses DESC, probe) AS top_path
FROM (SELECT *, count(probe) OVER (PARTITION BY ip, start_time, probe) AS uses FROM marked)
GROUP BY ip, start_time HAVING paths >= 10 AND probes * 2 >= count(*)"""

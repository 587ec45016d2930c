"""Session and site navigation queries, each paired with its equivalent SQL."""

from pyspark.sql import DataFrame, SparkSession

from logwake.analyses import navigation, visits
from logwake.plans.inputs import read_log_requests
from logwake.plans.terms import (
    TOTAL_BYTES,
    IS_ERROR,
    COMMON_CTES,
    period_start_sql,
    epoch_to_timestamp_sql,
)


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by IP address, splitting on gaps of more than 30 minutes."""
    return visits.build_client_sessions(read_log_requests(spark, data_dir))


CLIENT_SESSIONS_SQL = f"""{COMMON_CTES}
SELECT ip, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS requests,
    count(*) FILTER ({IS_ERROR}) AS errors, {TOTAL_BYTES} AS bytes,
    first(path ORDER BY sec, line_id) AS entry_path, last(path ORDER BY sec, line_id) AS exit_path
FROM in_sessions GROUP BY ip, visit"""


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions for each hour."""
    return visits.concurrent_sessions(read_log_requests(spark, data_dir))


CONCURRENT_SESSIONS_SQL = f"""{COMMON_CTES},
spans AS (SELECT ip, visit, min(sec) AS since, max(sec) AS until FROM in_sessions GROUP BY ALL),
moments AS (
    SELECT since AS moment FROM spans
    UNION SELECT unnest(range({period_start_sql("since", 3600)}, until + 1, 3600)) FROM spans),
open_at AS (
    SELECT ip, visit, moment, count(*) OVER (PARTITION BY moment) AS n
    FROM moments JOIN spans ON moment >= since AND moment <= until)
SELECT {epoch_to_timestamp_sql(period_start_sql("moment", 3600))} AS start_time, count(DISTINCT (ip, visit)) AS sessions,
    max(n) AS peak_sessions, {epoch_to_timestamp_sql("first(moment ORDER BY n DESC, moment)")} AS peak_time
FROM open_at GROUP BY start_time"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions at each funnel stage: product view, basket, checkout and payment."""
    return visits.build_purchase_funnel(read_log_requests(spark, data_dir))


PURCHASE_FUNNEL_SQL = f"""{COMMON_CTES},
stories AS (
    SELECT min(log_date) AS log_date, string_agg(
        CASE WHEN line_id IN (SELECT line_id FROM product_views) THEN 'v'
            WHEN method = 'POST' AND path = '/basket/add' AND code BETWEEN 200 AND 299 THEN 'a'
            WHEN method = 'GET' AND path = '/checkout' AND code = 200 THEN 'c'
            WHEN method = 'POST' AND path = '/checkout/pay' AND code = 200 THEN 'p' END,
        '' ORDER BY sec, line_id) AS story
    FROM in_sessions GROUP BY ip, visit)
SELECT log_date, count(*) AS sessions, count(*) FILTER (story LIKE '%v%') AS viewed,
    count(*) FILTER (story LIKE '%v%a%') AS added,
    count(*) FILTER (story LIKE '%v%a%c%') AS checked_out,
    count(*) FILTER (story LIKE '%v%a%c%p%') AS paid
FROM stories GROUP BY log_date"""


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, entrances, exits, bounces and time on page for each page."""
    return navigation.page_engagement(read_log_requests(spark, data_dir))


PAGE_ENGAGEMENT_SQL = f"""{COMMON_CTES}
SELECT path, count(*) AS views, count(DISTINCT ip) AS ips, count(*) FILTER (opens = 1) AS entrances,
    count(*) FILTER (stay IS NULL) AS exits,
    count(*) FILTER (opens = 1 AND stay IS NULL) AS bounces,
    avg(stay) AS mean_seconds
FROM steps GROUP BY path"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between each pair of pages."""
    return navigation.count_page_transitions(read_log_requests(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""{COMMON_CTES}
SELECT *, m.moves / sum(m.moves) OVER (PARTITION BY from_path) AS share FROM moves AS m"""


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the page transition graph."""
    return navigation.compute_page_rank(read_log_requests(spark, data_dir))


PAGE_RANK_SQL = f"""{COMMON_CTES},
viewed AS (SELECT path, count(*) OVER () AS n FROM page_views GROUP BY path),
links AS (
    SELECT from_path, to_path, m.moves / sum(m.moves) OVER (PARTITION BY from_path) AS share,
        false AS dead_end
    FROM moves AS m
    UNION ALL SELECT path, path, 0, path NOT IN (SELECT from_path FROM moves) FROM viewed),
scores(step, path, n, score) AS (
    SELECT 0, path, n, 1 / n FROM viewed
    UNION ALL
    SELECT step + 1, to_path, n,
        0.15 / n + 0.85 * (sum(score * share) + sum(sum(if(dead_end, score, 0))) OVER () / n)
    FROM scores JOIN links ON path = from_path WHERE step < 20 GROUP BY step, to_path, n)
SELECT path, score FROM scores WHERE step = 20"""


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each page."""
    return navigation.compute_click_depth(read_log_requests(spark, data_dir))


CLICK_DEPTH_SQL = f"""{COMMON_CTES},
viewed AS (SELECT DISTINCT path FROM page_views),
reached(path, depth, via_path) USING KEY (path) AS (
    SELECT path, 0, NULL::VARCHAR FROM viewed WHERE path = '/'
    UNION ALL
    SELECT to_path, min(depth) + 1, min(from_path) FROM reached JOIN moves ON path = from_path
    WHERE to_path NOT IN (SELECT path FROM recurring.reached) GROUP BY to_path)
FROM viewed LEFT JOIN reached USING (path)"""


def frequent_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the route sequences shared by at least 1% of visits."""
    return navigation.find_frequent_journeys(read_log_requests(spark, data_dir))


FREQUENT_JOURNEYS_SQL = f"""{COMMON_CTES},
places AS (
    SELECT dense_rank() OVER (ORDER BY ip, visit) AS id, route,
        row_number() OVER (ORDER BY sec, line_id) AS place
    FROM in_visits),
needed AS (SELECT greatest(2, (max(id) + 99) // 100) AS visits FROM places),
common AS (
    SELECT id, route, list(place) AS places FROM places GROUP BY id, route
    QUALIFY count(*) OVER (PARTITION BY route) >= (FROM needed)),
found(id, journey, length, place) AS (
    SELECT id, route, 1, list_min(places) FROM common
    UNION ALL
    SELECT id, journey || ' ' || route, length + 1, list_min([p FOR p IN c.places IF p > place])
    FROM found JOIN common AS c USING (id) WHERE length < 4 AND list_max(c.places) > place
    QUALIFY count(*) OVER (PARTITION BY journey, route) >= (FROM needed))
SELECT journey, length, count(*) AS visits FROM found WHERE length > 1 GROUP BY ALL"""

"""Shared DuckDB SQL fragments and common table expressions (CTEs) for the plans.

This module shares no code with the Spark parser, so a bug in one cannot be masked by the other.
Times are epoch seconds (``sec``) or timezone-naive UTC timestamps.
"""

REQUEST_PATTERN = r'(\S+) (\S+) (\S+) (\[.*?\]) "([A-Z]+) (\S+) (\S+)" (\d{3}) (\d+|-)'
STATUS_EVENT_PATTERN = r'\[(.*?)\] ".*?" (\d{3})'

_TIMESTAMP_PATTERN = r"\d\d/[A-Za-z]{3}/\d{4}:([01]\d|2[0-3])(:[0-5]\d){2} [+-]((0\d|1[0-7])[0-5]\d|1800)"

IS_ERROR = "code IN (404, 500)"
IS_FAILURE = "code BETWEEN 500 AND 599"
TOTAL_BYTES = "coalesce(sum(size), 0)::BIGINT"

STATUS_LABEL = """CASE code
    WHEN 200 THEN 'Succès de la requête' WHEN 301 THEN 'Redirection' WHEN 403 THEN 'Accès refusé'
    WHEN 404 THEN 'Ressource non trouvée' WHEN 500 THEN 'Erreur interne du serveur' END"""
STATUS_LABEL_OR_DEFAULT = f"coalesce({STATUS_LABEL}, 'Autre code')"


def epoch_to_timestamp_sql(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a timestamp."""
    return f"make_timestamp(({epoch_seconds})::BIGINT * 1000000)"


def period_start_sql(epoch_seconds: str, period_seconds: int) -> str:
    """Return SQL that floors epoch seconds to the start of their period, even before 1970."""
    return f"(floor({epoch_seconds} / {period_seconds})::BIGINT * {period_seconds})"


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio rounded half up to four decimal places using integer arithmetic."""
    return f"((({numerator}) * 20000 + {denominator}) // (2 * {denominator}))::DOUBLE / 10000"


def _epoch_seconds_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '{_TIMESTAMP_PATTERN}') AND {column}[8:11] <> '0000' THEN
        epoch(try_strptime({column}[1:20], '%d/%b/%Y:%H:%M:%S'))::BIGINT
        - ({column}[23:24]::INT * 3600 + {column}[25:26]::INT * 60) * if({column}[22] = '-', -1, 1) END"""


def _parsed_log_ctes(table: str, prefix: str) -> str:
    return f"""
{prefix}fields AS (
    SELECT *, unnest(regexp_extract(value, '^{REQUEST_PATTERN}$',
        ['ip', 'logname', 'user', 'timestamp', 'method', 'url', 'protocol', 'digits', 'length']))
    FROM {table} WHERE regexp_full_match(value, '{REQUEST_PATTERN}')),
{prefix}requests AS (
    SELECT * EXCLUDE (length), digits::INT AS code,
        if(length = '-', NULL, TRY_CAST(length AS BIGINT)) AS size,
        split_part(url, '?', 1) AS path,
        if(contains(url, '?'), string_split(url[strpos(url, '?') + 1:], '&'), []) AS pieces,
        "timestamp"[2:-2] AS time_text, {_epoch_seconds_sql("time_text")} AS sec,
        {epoch_to_timestamp_sql("sec")} AS event_time, event_time::DATE AS log_date
    FROM {prefix}fields),
{prefix}timed AS (FROM {prefix}requests WHERE sec IS NOT NULL),
{prefix}events AS (
    SELECT *, regexp_extract(value, '{STATUS_EVENT_PATTERN}', 2) AS code,
        regexp_extract(value, '{STATUS_EVENT_PATTERN}', 1) AS time_text, {_epoch_seconds_sql("time_text")} AS sec,
        {period_start_sql("sec", 10)} AS win,
        {epoch_to_timestamp_sql("win")} AS start_time, {epoch_to_timestamp_sql("win + 10")} AS end_time
    FROM {table}),
{prefix}errors AS (FROM {prefix}events WHERE sec IS NOT NULL AND code IN ('404', '500')),
{prefix}error_counts AS (
    SELECT win, start_time, end_time, code, count(*) AS count FROM {prefix}errors GROUP BY ALL)"""


def _session_cte(cte_name: str, table: str, order_by: str) -> str:
    return f"""
{cte_name} AS (
    SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY {order_by}) AS visit
    FROM (
        SELECT *, coalesce(sec - lag(sec) OVER (PARTITION BY ip ORDER BY {order_by}) > 1800, true)::INT
            AS opens
        FROM {table}))"""


COMMON_CTES = rf"""
WITH RECURSIVE {_parsed_log_ctes("access_log", "")}, {_parsed_log_ctes("log_feed", "feed_")},
routed AS (
    SELECT *, array_to_string(
        [if(regexp_full_match(part, '\d+'), ':id', part) FOR part IN string_split(path, '/')], '/'
    ) AS route
    FROM requests),
page_views AS (
    FROM routed WHERE sec IS NOT NULL AND method = 'GET' AND code IN (200, 304)
        AND NOT starts_with(path, '/static/') AND NOT starts_with(path, '/api/')),
product_views AS (
    SELECT *, split_part(path, '/', 4) AS product
    FROM page_views WHERE regexp_full_match(path, '/shop/[^/]+/\d+')),
{_session_cte("in_sessions", "timed", "sec, line_id")},
{_session_cte("in_visits", "page_views", "sec, line_id")},
{_session_cte("feed_in_sessions", "feed_timed", "sec")},
steps AS (
    SELECT ip, path, opens, lead(path) OVER onward AS next_path, lead(sec) OVER onward - sec AS stay
    FROM in_visits WINDOW onward AS (PARTITION BY ip, visit ORDER BY sec, line_id)),
moves AS (
    SELECT path AS from_path, next_path AS to_path, count(*) AS moves, count(DISTINCT ip) AS ips
    FROM steps WHERE path <> next_path GROUP BY ALL),
feed_fronts AS (
    SELECT batch_no,
        max(latest) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
            AS front
    FROM (SELECT DISTINCT batch_no FROM log_feed)
    LEFT JOIN (SELECT batch_no, max(sec) AS latest FROM feed_errors GROUP BY ALL) USING (batch_no)),
monitored AS (
    SELECT *, coalesce(win + 10 > front - 60, true) AS kept
    FROM feed_errors JOIN feed_fronts USING (batch_no))"""

"""Plans for search, product, basket, campaign and referrer analyses."""

from pyspark.sql import DataFrame, SparkSession

from logwake.analyses import baskets, shop
from logwake.operators.parsing import parse_combined_requests
from logwake.plans.inputs import read_log_lines, read_log_requests
from logwake.plans.terms import IS_FAILURE, REQUEST_PATTERN, COMMON_CTES

_TO_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count search terms decoded from URL query strings."""
    return shop.count_search_terms(read_log_requests(spark, data_dir))


SEARCH_TERMS_SQL = f"""{COMMON_CTES},
asked AS (
    SELECT ip, [p[3:] FOR p IN pieces IF starts_with(p, 'q=')][1] AS q
    FROM requests WHERE path = '/search'),
decoded AS (
    SELECT ip, TRY(url_decode(replace(q, '+', ' '))) AS text
    FROM asked WHERE regexp_full_match(q, '([^%]|%[0-9A-Fa-f][0-9A-Fa-f])*'))
SELECT trim(regexp_replace(translate(text, {_TO_LOWER}), ' +', ' ', 'g'), ' ') AS term,
    count(*) AS searches, count(DISTINCT ip) AS ips
FROM decoded WHERE NOT contains(text, chr(65533)) AND term <> '' GROUP BY term"""


def combined_format_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic by referrer host, using only lines in Combined Log Format."""
    return shop.summarize_referrer_hosts(
        parse_combined_requests(read_log_lines(spark, data_dir))
    )


COMBINED_FORMAT_REFERRERS_SQL = f"""
WITH combined AS (
    SELECT unnest(regexp_extract(value, '^{REQUEST_PATTERN} "([^"]*)" "([^"]*)"$', ['ip', 'logname', 'user',
        'time', 'method', 'url', 'protocol', 'code', 'size', 'referrer', 'agent']))
    FROM access_log),
sites AS (
    SELECT *, regexp_extract(translate(referrer, {_TO_LOWER}), '^https?://([^/:?#]*)', 1) AS site
    FROM combined WHERE ip <> '')
SELECT if(site = '', '(none)', site) AS host, count(*) AS requests, count(DISTINCT ip) AS ips,
    count(DISTINCT agent) AS agents, count(*) FILTER (code = '404') AS not_found
FROM sites GROUP BY host"""


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten products by day-over-day increase in views."""
    return shop.find_trending_products(read_log_requests(spark, data_dir))


TRENDING_PRODUCTS_SQL = f"""{COMMON_CTES},
daily AS (SELECT log_date, product, count(*) AS views FROM product_views GROUP BY ALL),
compared AS (
    SELECT d.*, coalesce(p.views, 0) AS previous_views
    FROM daily AS d LEFT JOIN daily AS p ON p.product = d.product AND p.log_date = d.log_date - 1)
SELECT log_date, (row_number() OVER (
        PARTITION BY log_date ORDER BY views - previous_views DESC, product))::INT AS position,
    product, views, previous_views
FROM compared WHERE views > previous_views QUALIFY position <= 10"""


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-viewed products for each product, ranked by shared IP count."""
    return shop.find_coviewed_products(read_log_requests(spark, data_dir))


PRODUCTS_VIEWED_TOGETHER_SQL = f"""{COMMON_CTES},
seen AS (
    SELECT ip, product, count(*) OVER (PARTITION BY product) AS ips
    FROM product_views GROUP BY ip, product)
SELECT a.product,
    (row_number() OVER (PARTITION BY a.product ORDER BY count(*) DESC, b.product))::INT AS position,
    b.product AS other_product, count(*) AS shared_ips,
    count(*) / (a.ips + b.ips - count(*)) AS overlap
FROM seen AS a JOIN seen AS b ON a.ip = b.ip AND a.product <> b.product
GROUP BY a.product, b.product, a.ips, b.ips HAVING count(*) >= 2 QUALIFY position <= 5"""


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to campaigns by last touch, with a seven-day lookback window."""
    return shop.campaign_attribution(read_log_requests(spark, data_dir))


CAMPAIGN_ATTRIBUTION_SQL = f"""{COMMON_CTES},
touched AS (
    SELECT ip, sec, line_id, [p[10:] FOR p IN pieces IF starts_with(p, 'campaign=')][1] AS campaign
    FROM timed WHERE campaign <> ''),
credited AS (
    SELECT campaign, p.ip AS buyer
    FROM (FROM timed WHERE method = 'POST' AND path = '/checkout/pay' AND code = 200) AS p
    LEFT JOIN touched AS t ON t.ip = p.ip AND t.sec <= p.sec AND t.sec >= p.sec - 604800
    QUALIFY row_number() OVER (PARTITION BY p.line_id ORDER BY t.sec DESC, t.line_id DESC) = 1)
SELECT campaign, count(*) - count(buyer) AS touches, count(buyer) AS purchases,
    count(DISTINCT buyer) AS buyers
FROM (FROM credited UNION ALL SELECT campaign, NULL FROM touched) GROUP BY campaign"""


def basket_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each product added to a basket is bought, removed or abandoned."""
    return baskets.basket_outcomes(read_log_requests(spark, data_dir))


BASKET_OUTCOMES_SQL = rf"""{COMMON_CTES},
adds AS (
    SELECT *, [p[4:] FOR p IN pieces IF starts_with(p, 'id=')][1] AS product FROM in_sessions
    WHERE method = 'POST' AND path = '/basket/add' AND code // 100 = 2
        AND regexp_full_match(product, '\d+')),
sequels AS (
    SELECT a.line_id, a.product, [b.sec, b.line_id] AS place, b.{IS_FAILURE} AS failure, CASE
        WHEN b.method = 'POST' AND b.path = '/checkout/pay' AND b.code = 200 THEN 'bought'
        WHEN b.method = 'DELETE' AND b.path = '/api/basket/' || a.product AND b.code // 100 = 2
            THEN 'removed' END AS outcome
    FROM adds AS a LEFT JOIN in_sessions AS b
        ON a.ip = b.ip AND a.visit = b.visit AND (b.sec, b.line_id) > (a.sec, a.line_id))
SELECT product, count(*) AS adds, count(*) FILTER (fate = 'bought') AS bought,
    count(*) FILTER (fate = 'removed') AS removed, count(*) FILTER (fate IS NULL) AS abandoned,
    count(*) FILTER (fate IS NULL AND failed) AS abandoned_after_failure
FROM (
    SELECT product, arg_min(outcome, place) FILTER (outcome IS NOT NULL) AS fate,
        bool_or(failure) AS failed
    FROM sequels GROUP BY line_id, product)
GROUP BY product"""

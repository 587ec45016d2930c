"""Shop URL conventions and predicates for identifying page, product and form requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, substring_index

from logwake.functions.measures import is_served
from logwake.functions.times import MINUTE
from logwake.functions.urls import extract_path
from logwake.operators.parsing import filter_timestamped_requests

HOME_PATH = "/"
SEARCH_PATH = "/search"
SIGN_IN_PATH = "/account/signin"
ADD_TO_BASKET_PATH = "/basket/add"
BASKET_ITEM_PREFIX = "/api/basket/"
CHECKOUT_PATH = "/checkout"
PAYMENT_PATH = "/checkout/pay"
ASSET_PREFIXES = ("/static/", "/api/")
SHOP_PREFIX = "/shop/"
PRODUCT_PATTERN = rf"{SHOP_PREFIX}[^/]+/(\d+)"

# The value of the user field for unauthenticated requests.
ANONYMOUS_USER = "-"

# Inactivity timeout: a longer gap between requests ends the session.
SESSION_GAP_SECONDS = 30 * MINUTE


def matches_endpoint(method: str, path: str) -> Column:
    """Return whether the request has exactly this method and path."""
    return (col("method") == method) & (extract_path("url") == path)


def is_page_view() -> Column:
    """Return whether the request is a page view, excluding static assets and API calls."""
    condition = (col("method") == "GET") & is_served()
    for prefix in ASSET_PREFIXES:
        condition &= ~col("url").startswith(prefix)
    return condition


def is_product_view() -> Column:
    """Return whether the request is a product page view."""
    has_shop_prefix = col("url").startswith(SHOP_PREFIX)
    return (
        has_shop_prefix
        & is_page_view()
        & extract_path("url").rlike(rf"\A{PRODUCT_PATTERN}\z")
    )


def authenticated_user() -> Column:
    """Return the request's user, or null for anonymous requests."""
    return nullif(col("user"), lit(ANONYMOUS_USER))


def filter_page_views(requests: DataFrame) -> DataFrame:
    """Filter to timestamped page views and add a ``path`` column."""
    return filter_timestamped_requests(requests.where(is_page_view())).withColumn(
        "path", extract_path("url")
    )


def filter_product_views(requests: DataFrame) -> DataFrame:
    """Filter to timestamped product views and add ``aisle`` and ``product`` string columns."""
    last_two_segments = substring_index(extract_path("url"), "/", -2)
    product_columns = {
        "aisle": substring_index(last_two_segments, "/", 1),
        "product": substring_index(last_two_segments, "/", -1),
    }
    return filter_timestamped_requests(requests.where(is_product_view())).withColumns(
        product_columns
    )

"""Shared predicates and aggregates over request columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, when

# Status codes that count as errors. Other 4xx and 5xx codes do not.
ERROR_CODES = (404, 500)

# Status codes that count as successfully served.
SERVED_CODES = (200, 304)


def is_error() -> Column:
    """Check whether the status code is in ``ERROR_CODES``."""
    return col("code").isin(*ERROR_CODES)


def is_server_error() -> Column:
    """Check whether the status code is a 5xx server error."""
    return col("code").between(500, 599)


def is_served() -> Column:
    """Check whether the resource was served, either directly or from the client's cache."""
    return col("code").isin(*SERVED_CODES)


def sum_or_zero(value_col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value_col), lit(0))


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum a column over the rows matching ``condition``; 0 if none match."""
    return sum_or_zero(when(condition, col(value_col)))


def rounded_share(numerator: Column, denominator: Column, decimals: int = 4) -> Column:
    """Return the ratio rounded half up, using decimal arithmetic so that ties are exact."""
    ratio = try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return F.round(ratio, decimals).cast("double")


def argmax(item_col: str, value_col: str) -> Column:
    """Aggregate to the non-null item with the largest value, breaking ties by the smallest item."""
    sort_key = struct((-col(value_col)).alias("rank"), col(item_col).alias("item"))
    return F.min(when(col(item_col).isNotNull(), sort_key))["item"]

"""Parse raw log lines into typed rows. All functions support batch and streaming DataFrames.

The raw line is read from the ``value`` column; other input columns are passed through.
"""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, contains, explode, get, isnotnull, lit

from logwake.functions import grammar
from logwake.functions.measures import ERROR_CODES


def with_non_null_column(df: DataFrame, name: str, expr: Column | str) -> DataFrame:
    """Set a column to an expensive expression and keep the rows where it is not null.

    With a plain filter, Catalyst would evaluate the expression twice and before every other
    predicate. Wrapped in a generator, it is evaluated once, and later filters on other columns are
    pushed below it, so it runs only for the rows that pass them.
    """
    return df.withColumn(name, explode(array(expr))).where(isnotnull(name))


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that fully match Common Log Format."""
    return lines.where(grammar.is_request())


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse each valid line into its nine fields and a nullable ``event_time``.

    One regex match both validates a line and extracts its timestamp. Catalyst pushes later filters
    on the other fields below that match, so it runs only for the lines that pass them.
    """
    passthrough_cols = [name for name in lines.columns if name != "value"]
    event_time = grammar.parse_log_time("timestamp", bracketed=True).alias("event_time")
    matched = lines.withColumn("timestamp", explode(grammar.request_match()))
    return matched.select(*passthrough_cols, *grammar.request_fields(), event_time)


def parse_combined_requests(lines: DataFrame) -> DataFrame:
    """Like :func:`parse_requests` for Combined Log Format, adding ``referrer`` and ``agent``."""
    combined = lines.where(grammar.is_combined_request())
    return parse_requests(combined.withColumns(grammar.split_combined_line()))


def inspect_lines(lines: DataFrame) -> DataFrame:
    """Keep every line, adding a ``valid`` flag and, for valid lines, the ``event_time``."""
    return lines.withColumn("_timestamp", get(grammar.request_match(), 0)).select(
        *lines.columns,
        isnotnull("_timestamp").alias("valid"),
        grammar.parse_log_time("_timestamp", bracketed=True).alias("event_time"),
    )


def filter_timestamped_requests(requests: DataFrame) -> DataFrame:
    """Keep the requests with a non-null ``event_time``."""
    return with_non_null_column(requests, "event_time", "event_time")


def parse_status_events(lines: DataFrame) -> DataFrame:
    """Leniently parse every line into a ``timestamp`` (or null) and ``code`` string (or empty)."""
    raw_fields = {
        "timestamp": grammar.status_event_time_text(),
        "code": grammar.status_event_code(),
    }
    events = lines.withColumns(raw_fields).drop("value")
    return events.withColumn("timestamp", grammar.parse_log_time("timestamp"))


def parse_timestamped_status_events(lines: DataFrame) -> DataFrame:
    """Return the status events with a parseable timestamp."""
    return with_non_null_column(parse_status_events(lines), "timestamp", "timestamp")


def parse_error_events(
    lines: DataFrame, codes: Sequence[int] = ERROR_CODES
) -> DataFrame:
    """Return the timestamped status events with one of the given status codes.

    A substring prefilter avoids running the regex on most non-error traffic.
    """
    code_strings = [f"{code:03d}" for code in codes]
    predicates = (
        contains("value", lit(f'" {code_string}')) for code_string in code_strings
    )
    candidates = lines.where(functools.reduce(operator.or_, predicates, lit(False)))
    return parse_timestamped_status_events(candidates).where(
        col("code").isin(code_strings)
    )

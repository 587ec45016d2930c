"""Expressions for parsing a log line, which is always in the ``value`` column.

*Strict* parsing accepts only complete Common Log Format lines and yields nine fields. *Lenient*
parsing searches anywhere in a line for a bracketed timestamp, a quoted string and a status code.
The difference is intentional: reports need clean records, while monitoring must catch every error.

These expressions never raise on malformed input, regardless of the session's ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    endswith,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    rlike,
    substring,
    substring_index,
    try_to_timestamp,
    when,
)

# Patterns for a full request, the combined-format suffix, the lenient timestamp and status, and
# the local time of day, followed by the timestamp format.
REQUEST_PATTERN = r'(\S+) (\S+) (\S+) (\[.*?\]) "([A-Z]+) (\S+) (\S+)" (\d{3}) (\d+|-)'
COMBINED_SUFFIX_PATTERN = r' "([^"]*)" "([^"]*)"'
STATUS_EVENT_PATTERN = r'\[(.*?)\] ".*?" (\d{3})'
CLOCK_PATTERN = r"\[\d{2}/[A-Za-z]{3}/\d{4}:(\d{2}):(\d{2}):(\d{2}) [+-]\d{4}\]"
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

_TIME_BYTES = len("21/Oct/2025:09:15:02 +0200")

# Matches the same input as REQUEST_PATTERN anchored at the start of a line, in half the time: it
# captures only the timestamp and skips straight to the first closing bracket.
_REQUEST_PREFIX_PATTERN = (
    r'(?s)\A\S+ \S+ \S+ (\[(?>[^\]]*).*?\]) "[A-Z]+ \S+ \S+" \d\d\d (?:\d+|-)'
)
_FULL_REQUEST_PATTERN = rf"{_REQUEST_PREFIX_PATTERN}\z"


def is_request() -> Column:
    """Check whether the entire line matches Common Log Format; null for a null line."""
    return rlike("value", lit(_FULL_REQUEST_PATTERN))


def request_match() -> Column:
    """Return an array containing the bracketed timestamp if the line is a valid request."""
    return regexp_extract_all("value", lit(_FULL_REQUEST_PATTERN))


def is_combined_request() -> Column:
    """Check whether the line is a request followed by a quoted referrer and user agent."""
    is_full_match = rlike(
        "value", lit(rf"{_REQUEST_PREFIX_PATTERN}{COMBINED_SUFFIX_PATTERN}\z")
    )
    return endswith("value", lit('"')) & is_full_match


def has_trailing_text() -> Column:
    """Check whether the line starts with a complete request followed by a space."""
    return rlike("value", lit(f"{_REQUEST_PREFIX_PATTERN} "))


def request_fields() -> list[Column]:
    """Return the nine typed request fields. Requires an existing ``timestamp`` column.

    Only the timestamp can contain a space, so the other fields are the first three and the last
    five tokens. Extracting them by position is far cheaper than one regex match per field.
    """
    fields = {
        "ip": _token_at_sql(1),
        "logname": _token_at_sql(2),
        "user": _token_at_sql(3),
        "timestamp": "`timestamp`",
        "method": f"substr({_token_at_sql(-5)}, 2)",
        "url": _token_at_sql(-4),
        "protocol": f"left({_token_at_sql(-3)}, length({_token_at_sql(-3)}) - 1)",
        "code": _try_cast_number_sql(_token_at_sql(-2), "INT"),
        "size": _try_cast_number_sql(_token_at_sql(-1), "BIGINT"),
    }
    return [expr(f"{sql} AS `{name}`") for name, sql in fields.items()]


def request_code_text() -> Column:
    """Extract a request's three-digit status code as a raw string."""
    return expr(_token_at_sql(-2))


def split_combined_line() -> dict[str, Column]:
    """Split a combined-format line into the plain request (``value``), referrer and user agent."""
    return {
        "value": regexp_replace("value", rf"{COMBINED_SUFFIX_PATTERN}\z", ""),
        "referrer": expr(_token_at_sql(-4, '"')),
        "agent": expr(_token_at_sql(-2, '"')),
    }


def status_event_time_text() -> Column:
    """Extract the timestamp string using lenient parsing; empty if the line does not match."""
    time_text = substring_index(expr(_substring_after_sql("value", "[")), '] "', 1)
    return when(status_event_code() == "", "").otherwise(time_text)


def status_event_code() -> Column:
    """Extract the three-digit status code using lenient parsing; empty if the line does not match.

    If STATUS_EVENT_PATTERN does not match at the first ``[`` and the first ``] "`` after it, it
    cannot match later. Splitting the line there keeps the cost linear, even for malformed input.
    """
    remainder_sql = _substring_after_sql(_substring_after_sql("value", "["), '] "')
    return regexp_extract(expr(remainder_sql), r'" (\d\d\d)', 1)


def parse_log_time(column_name: str, *, bracketed: bool = False) -> Column:
    """Parse a string column as a timestamp; null unless it is valid and in the exact log format.

    Spark's parser alone would also accept signed or five-digit years, and the year 0000.
    """
    time_format = f"'['{TIME_FORMAT}']'" if bracketed else TIME_FORMAT
    expected_length = _TIME_BYTES + 2 if bracketed else _TIME_BYTES
    passes_precheck = expr(
        f"octet_length(`{column_name}`) = {expected_length} AND NOT contains(`{column_name}`, '/0000:')"
    )
    return when(passes_precheck, try_to_timestamp(column_name, lit(time_format)))


def second_of_day() -> Column:
    """Return seconds since midnight in the server's local time, ignoring the date and offset."""
    time_text = regexp_substr("value", lit(CLOCK_PATTERN))
    hour, minute, second = (
        substring(time_text, pos, 2).cast("int") for pos in (14, 17, 20)
    )
    return hour * 3600 + minute * 60 + second


# The helpers below build SQL strings. Every job starts with these expressions, and passing them as
# strings takes nine JVM calls instead of a thousand.


def _token_at_sql(position: int, separator: str = " ") -> str:
    """Build SQL for the token at a 1-based position, counting from the end if negative."""
    substring_sql = f"substring_index(value, '{separator}', {position})"
    if abs(position) == 1:
        return substring_sql
    return (
        f"substring_index({substring_sql}, '{separator}', {-1 if position > 0 else 1})"
    )


def _substring_after_sql(text_sql: str, delimiter: str) -> str:
    """Build SQL for any text after the first ``delimiter``. Byte slicing avoids a character scan."""
    start_sql = f"octet_length(substring_index({text_sql}, '{delimiter}', 1)) + {len(delimiter) + 1}"
    return f"CAST(substr(CAST({text_sql} AS BINARY), {start_sql}) AS STRING)"


def _try_cast_number_sql(token_sql: str, data_type: str) -> str:
    """Build SQL to cast only tokens starting with a digit, as failed casts cost a JVM exception."""
    return f"IF(ascii({token_sql}) BETWEEN ascii('0') AND ascii('9'), TRY_CAST({token_sql} AS {data_type}), NULL)"

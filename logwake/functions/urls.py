"""Column expressions for parsing request URLs and referrers."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    translate,
    try_url_decode,
    when,
)


def extract_path(url: Column | str) -> Column:
    """Return the part of the URL before the first ``?``, without decoding it."""
    return substring_index(url, "?", 1)


def path_to_route(path: Column | str) -> Column:
    """Replace every numeric path segment with ``:id``."""
    return regexp_replace(path, r"(?<![^/])\d++(?![^/])", ":id")


def extract_query_parameter(url: Column, name: str) -> Column:
    """Return the raw value of the first query parameter called ``name``; empty if absent."""
    query = substr(url, length(extract_path(url)) + 2)
    value = regexp_extract(query, rf"(?:\A|&){re.escape(name)}=([^&]*)", 1)
    return when(url.contains(f"{name}="), value).otherwise("")


def form_decoded(text: Column) -> Column:
    """Decode form-encoded text once; null for malformed percent escapes or invalid UTF-8."""
    decoded = try_url_decode(when(~text.rlike("%(?![0-9A-Fa-f]{2})"), text))
    return when(~decoded.contains("\N{REPLACEMENT CHARACTER}"), decoded)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def web_host(url: Column | str) -> Column:
    """Extract the lowercase host of an ``http`` or ``https`` URL; null if it has none."""
    host = regexp_extract(url, r"\A(?i:https?)://([^/:?#]*)", 1)
    return nullif(ascii_lower(host), lit(""))

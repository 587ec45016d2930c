"""Test strict and lenient log line parsing. All malformed lines are synthetic."""

import datetime
import re
import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logwake.analyses.quality import with_rejection_reason
from logwake.functions import grammar
from logwake.operators import parsing
from logwake.session import temporary_settings
from tests.logs import (
    BASE_TIME,
    sort_rows,
    line,
    make_lines_df,
    make_requests_df,
    collect_sorted_rows,
)

VALID_LINE = line(36_000, 404, url="/a", size=12)
LOG_TIMESTAMP = "27/Oct/2025:10:00:00 +0000"

# Maps each case name to the input line, the expected (code, size, time) from the strict parser,
# the expected (code, time) from the lenient error event parser, and the quarantine reason.
CASES = {
    "plain": (VALID_LINE, (404, 12, 36_000), ("404", 36_000), None),
    "ipv6": (
        VALID_LINE.replace("10.0.0.1", "::1"),
        (404, 12, 36_000),
        ("404", 36_000),
        None,
    ),
    "no size": (VALID_LINE[:-2] + "-", (404, None, 36_000), ("404", 36_000), None),
    "huge size": (VALID_LINE + "9" * 20, (404, None, 36_000), ("404", 36_000), None),
    "combined": (f'{VALID_LINE} "-" "curl"', None, ("404", 36_000), "trailing_text"),
    "trailing space": (f"{VALID_LINE} ", None, ("404", 36_000), "trailing_text"),
    "leading space": (f" {VALID_LINE}", None, ("404", 36_000), "bad_fields"),
    "lower method": (
        VALID_LINE.replace("GET", "get"),
        None,
        ("404", 36_000),
        "bad_fields",
    ),
    "no request": (
        VALID_LINE.replace("GET /a HTTP/1.1", "-"),
        None,
        ("404", 36_000),
        "bad_fields",
    ),
    "space in url": (
        VALID_LINE.replace("/a", "/a b"),
        None,
        ("404", 36_000),
        "bad_fields",
    ),
    "four digits": (
        VALID_LINE.replace("404", "4040"),
        None,
        ("404", 36_000),
        "bad_fields",
    ),
    "forbidden": (VALID_LINE.replace("404", "403"), (403, 12, 36_000), None, None),
    "unavailable": (VALID_LINE.replace("404", "503"), (503, 12, 36_000), None, None),
    "code zero": (VALID_LINE.replace("404", "000"), (0, 12, 36_000), None, None),
    "arabic digits": (VALID_LINE.replace("404", "٤٠٤"), None, None, "unreadable"),
    "junk time": (
        VALID_LINE.replace(LOG_TIMESTAMP, "junk"),
        (404, 12, None),
        None,
        "bad_time",
    ),
    "no such day": (
        VALID_LINE.replace("27/Oct", "31/Nov"),
        (404, 12, None),
        None,
        "bad_time",
    ),
    "hour 24": (VALID_LINE.replace(":10:", ":24:"), (404, 12, None), None, "bad_time"),
    "signed year": (
        VALID_LINE.replace("2025", "-2025"),
        (404, 12, None),
        None,
        "bad_time",
    ),
    "year zero": (
        VALID_LINE.replace("2025", "0000"),
        (404, 12, None),
        None,
        "bad_time",
    ),
    "wide offset": (
        VALID_LINE.replace("+0000", "+1801"),
        (404, 12, None),
        None,
        "bad_time",
    ),
    "upper month": (
        VALID_LINE.replace("Oct", "OCT"),
        (404, 12, 36_000),
        ("404", 36_000),
        None,
    ),
    "west": (
        VALID_LINE.replace("+0000", "-0500"),
        (404, 12, 54_000),
        ("404", 54_000),
        None,
    ),
    "run together": (
        VALID_LINE + line(0, 200),
        (200, 10, None),
        ("404", 36_000),
        "bad_time",
    ),
    "blank": (" \t", None, None, "empty"),
    "empty": ("", None, None, "empty"),
    "null": (None, None, None, "empty"),
}

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, suppress_health_check=list(HealthCheck)
)
TOKENS = st.text('ab/?="[]-.:%0é色\N{GRINNING FACE}', min_size=1, max_size=8)
FRAGMENTS = st.sampled_from(
    [
        VALID_LINE,
        VALID_LINE[:30],
        VALID_LINE[13:],
        f"[{LOG_TIMESTAMP}]",
        "[",
        "]",
        '] "',
        '" ',
        '" 500',
        *" -7é",
    ]
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_and_lenient_parsers_accept_expected_lines(spark, ansi):
    case_names = list(CASES)
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        lines_df = make_lines_df(spark, [case[0] for case in CASES.values()])
        parsed_dfs = [
            parsing.parse_requests(lines_df).select(
                "line_id", "code", "size", "event_time"
            ),
            parsing.parse_error_events(lines_df).select("line_id", "code", "timestamp"),
        ]
        strict, lenient = (
            {case_names[row[0]]: row[1:] for row in collect_sorted_rows(df)}
            for df in parsed_dfs
        )
        reasons = dict(
            collect_sorted_rows(
                with_rejection_reason(lines_df).select("line_id", "reason")
            )
        )
    actual = {
        name: (strict.get(name), lenient.get(name), reasons[n])
        for n, name in enumerate(case_names)
    }
    assert actual == {name: case[1:] for name, case in CASES.items()}


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.integers(-(10**10), 10**10),
            st.integers(0, 999),
            TOKENS,
            TOKENS,
            st.sampled_from(["GET", "X", "OPTIONS"]),
            TOKENS,
            st.integers(0, 2**63 - 1),
            st.integers(-1080, 1080),
        ),
        min_size=20,
        max_size=40,
    )
)
def test_formatted_request_round_trips_through_parser(spark, records):
    parsed_df = make_requests_df(spark, [line(*record) for record in records])
    fields_df = parsed_df.select(
        "event_time", "code", "ip", "url", "method", "user", "size"
    )
    assert collect_sorted_rows(fields_df) == sort_rows(
        record[:-1] for record in records
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(FRAGMENTS, max_size=5).map("".join), min_size=100, max_size=200)
)
def test_optimized_parsers_match_reference_regexes(spark, lines):
    lines_df = make_lines_df(spark, lines)
    strict_matches = [
        re.fullmatch(grammar.REQUEST_PATTERN, log_line, re.ASCII) for log_line in lines
    ]
    string_cols = ["ip", "logname", "user", "timestamp", "method", "url", "protocol"]
    assert collect_sorted_rows(
        parsing.parse_requests(lines_df).select("line_id", *string_cols, "code")
    ) == [
        (line_id, *match.groups()[:7], int(match[8]))
        for line_id, match in enumerate(strict_matches)
        if match
    ]

    lenient_matches = [
        re.search(grammar.STATUS_EVENT_PATTERN, log_line, re.ASCII)
        for log_line in lines
    ]
    string_cols = [grammar.status_event_time_text(), grammar.status_event_code()]
    extracted_df = lines_df.select("line_id", *string_cols)
    assert collect_sorted_rows(extracted_df) == [
        (line_id, *(match.groups() if match else ("", "")))
        for line_id, match in enumerate(lenient_matches)
    ]


def test_long_malformed_lines_do_not_stall_parser(spark):
    lines_df = make_lines_df(
        spark, ['[] "' * 100_000, "a b c [" + '] "GET / x' * 100_000]
    )
    start_time = time.monotonic()
    assert (
        collect_sorted_rows(with_rejection_reason(lines_df).select("reason"))
        == [("unreadable",)] * 2
    )
    assert time.monotonic() - start_time < 60


def test_long_url_is_not_truncated(spark):
    url = "/" + "é/" * 500_000
    assert collect_sorted_rows(
        make_requests_df(spark, [line(url=url)]).select("url")
    ) == [(url,)]


def test_combined_log_format_yields_request_referrer_and_user_agent(spark):
    lines = [
        f'{VALID_LINE} "http://é.example/a b" "Bot 1.0"',
        f'{VALID_LINE} "" ""',
        f'{VALID_LINE} "x"',
        VALID_LINE,
    ]
    parsed_df = parsing.parse_combined_requests(make_lines_df(spark, lines))
    assert collect_sorted_rows(
        parsed_df.select("line_id", "url", "size", "event_time", "referrer", "agent")
    ) == [
        (0, "/a", 12, 36_000, "http://é.example/a b", "Bot 1.0"),
        (1, "/a", 12, 36_000, "", ""),
    ]


def test_second_of_day_uses_logged_local_time_without_validation(spark):
    lines = [
        line(0, offset_minutes=-300),
        "x [99/Foo/0000:25:61:01 -9999]",
        "[10:00:00]",
        None,
    ]
    seconds_df = make_lines_df(spark, lines).select("line_id", grammar.second_of_day())
    assert collect_sorted_rows(seconds_df) == [
        (0, 68_400),
        (1, 93_661),
        (2, None),
        (3, None),
    ]


def test_february_29_is_valid_only_in_leap_years(spark):
    second = int(
        (
            datetime.datetime(2024, 2, 29, tzinfo=datetime.UTC) - BASE_TIME
        ).total_seconds()
    )
    lines = [line(second), line(second).replace("2024", "2025")]
    assert collect_sorted_rows(make_requests_df(spark, lines).select("event_time")) == [
        (None,),
        (second,),
    ]

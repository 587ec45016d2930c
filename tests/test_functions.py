"""Table-driven tests for column expressions."""

import datetime
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from logwake.functions import addresses, measures, times, urls
from tests.logs import make_df, collect_sorted_rows


def assert_maps(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    cases: dict,
    input_type: str = "string",
) -> None:
    input_df = make_df(spark, [(value,) for value in cases], f"given {input_type}")
    assert (
        dict(collect_sorted_rows(input_df.select("given", column_fn(col("given")))))
        == cases
    )


def test_path_to_route_replaces_only_fully_numeric_segments(spark):
    cases = {
        "/a/12/34?x=1": "/a/:id/:id",
        "/a/12b//7/": "/a/12b//:id/",
        "5": ":id",
        "/٥": "/٥",
        "?/1": "",
    }
    assert_maps(spark, lambda url: urls.path_to_route(urls.extract_path(url)), cases)


def test_extract_query_parameter_returns_first_occurrence(spark):
    cases = {
        "/s?q=a&q=b": "a",
        "/s?aq=1&q=b=c?d": "b=c?d",
        "/s?q=&q=b": "",
        "/s&q=a": "",
        "/s?a=?q=1": "",
        "/s?" + "x=1&" * 20_000 + "q=far": "far",
    }
    assert_maps(spark, lambda url: urls.extract_query_parameter(url, "q"), cases)


def test_form_decoding_returns_null_for_malformed_input(spark):
    cases = {
        "a+b%2B%C3%a9": "a b+é",
        "%2541": "%41",
        "%": None,
        "%+1": None,
        "%C3": None,
    }
    assert_maps(spark, urls.form_decoded, cases)


def test_web_host_lowercases_only_ascii(spark):
    cases = {
        "HTTPS://WWW.É.org:8/a": "www.É.org",
        "http://a#b": "a",
        "http://": None,
        "-": None,
    }
    assert_maps(spark, urls.web_host, cases)


def test_converts_ipv4_address_to_integer(spark):
    cases = {
        "0.0.1.002": 258,
        "255.255.255.255": 2**32 - 1,
        "1.2.3.256": None,
        "1.2.3": None,
    }
    assert_maps(spark, addresses.ipv4_number, cases)


def test_zero_length_prefix_matches_every_address(spark):
    max_address = lit(2**32 - 1)
    cases = {0: 0, 8: 255, 32: 2**32 - 1}
    assert_maps(
        spark,
        lambda length: addresses.network_prefix(max_address, length),
        cases,
        "int",
    )


def test_shares_round_half_up_at_any_scale(spark):
    denominator = 2 * 10**17
    cases = {10**13: 0.0001, 10**13 - 1: 0.0, 57 * 10**13: 0.0029, denominator: 1.0}
    assert_maps(
        spark,
        lambda numerator: measures.rounded_share(numerator, lit(denominator)),
        cases,
        "bigint",
    )


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    cases = {
        -1: datetime.date(1969, 12, 31),
        86_399: datetime.date(1970, 1, 1),
        86_400: datetime.date(1970, 1, 2),
    }
    assert_maps(
        spark, lambda second: times.utc_date(timestamp_seconds(second)), cases, "bigint"
    )

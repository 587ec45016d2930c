"""Check that approximate aggregations match exact results within their documented error bounds."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from logwake.analyses import estimates as sketches
from logwake.plans import estimates, streams
from tests.comparison import as_pandas, run_reference_query


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_tolerance(result_df, expected: pd.DataFrame, keys: list[str]) -> None:
    """Assert that keys and zeros match exactly and other values differ by at most max(5%, 2)."""
    actual = as_pandas(result_df.toArrow()).set_index(keys).sort_index()
    expected = expected.set_index(keys).sort_index()
    assert list(actual.index) == list(expected.index) and list(actual) == list(expected)
    assert ((actual - expected).abs() <= (0.05 * expected).clip(lower=2)).all(axis=None)
    assert ((actual == 0) == (expected == 0)).all(axis=None)


def test_distinct_clients(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        """SELECT log_date, code, count(*) AS requests, count(DISTINCT ip) AS ips_estimate
        FROM timed GROUP BY ALL""",
    )
    result_df = estimates.approx_distinct_clients(spark, data_dir)
    assert_within_tolerance(result_df, expected, ["log_date", "code", "requests"])


def test_rolling_clients(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        """SELECT d.log_date, count(DISTINCT ip) FILTER (t.log_date = d.log_date) AS daily_estimate,
            count(DISTINCT ip) FILTER (t.log_date > d.log_date - 7) AS weekly_estimate,
            count(DISTINCT ip) AS total_estimate
        FROM (SELECT DISTINCT log_date FROM timed) AS d JOIN timed AS t ON t.log_date <= d.log_date
        GROUP BY d.log_date""",
    )
    assert_within_tolerance(
        estimates.approx_rolling_clients(spark, data_dir), expected, ["log_date"]
    )


def test_streaming_distinct_clients(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        """SELECT date_trunc('minute', event_time) AS start_time, count(*) AS requests,
            count(DISTINCT ip) AS ips_estimate,
            count(DISTINCT ip) FILTER (code IN (404, 500)) AS ips_hit_estimate
        FROM feed_timed GROUP BY ALL""",
    )
    assert_within_tolerance(
        streams.stream_approx_clients(spark, data_dir),
        expected,
        ["start_time", "requests"],
    )


def test_size_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_sizes = run_reference_query(
        data_dir, "SELECT server, size FROM requests WHERE size IS NOT NULL"
    )
    quantiles_by_server = {
        row.server: row
        for row in estimates.approx_size_quantiles(spark, data_dir).collect()
    }
    assert set(quantiles_by_server) == set(exact_sizes["server"])
    for server, sizes in exact_sizes.groupby("server")["size"]:
        assert quantiles_by_server[server].responses == len(sizes)
        for percentile in (50, 95, 99):
            size = quantiles_by_server[server][f"p{percentile}"]
            assert (sizes == size).any()
            assert (
                (sizes < size).mean() - 0.005
                <= percentile / 100
                <= (sizes <= size).mean() + 0.005
            )


def test_heavy_hitters(spark, data_dir):
    exact_counts = run_reference_query(
        data_dir,
        """SELECT 'ip' AS kind, ip AS item, count(*) AS n FROM requests GROUP BY ALL
        UNION ALL SELECT 'url', url, count(*) FROM requests GROUP BY ALL""",
    ).set_index(["kind", "item"])["n"]
    total = exact_counts["ip"].sum()
    estimated_counts = {
        row[:2]: row[2]
        for row in estimates.approx_heavy_hitters(spark, data_dir).collect()
    }
    assert set(exact_counts[exact_counts >= 0.005 * total].index) <= set(
        estimated_counts
    )
    for key, estimate in estimated_counts.items():
        assert (
            exact_counts[key] >= 0.004 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total
        )


def test_sketch_error_bounds_hold_when_input_exceeds_capacity(spark):
    total, id_col = 400_000, col("id")
    item_col = (
        when(id_col % 1000 < 5, "heavy")
        .when(id_col % 1000 < 8, "light")
        .otherwise(F.hex(id_col))
    )
    requests_df = spark.range(total, numPartitions=7).select(
        item_col.alias("ip"),
        item_col.alias("url"),
        lit("web1").alias("server"),
        lit(200).alias("code"),
        (id_col + 2**60).alias("size"),
        timestamp_seconds(lit(0)).alias("event_time"),
    )
    heavy_hitters = sketches.estimate_heavy_hitters(requests_df).collect()
    assert sorted(row[:2] for row in heavy_hitters) == [
        ("ip", "heavy"),
        ("url", "heavy"),
    ]
    assert all(
        abs(row.count_estimate - 0.005 * total) <= 0.001 * total
        for row in heavy_hitters
    )

    distinct_estimate = (
        sketches.estimate_distinct_clients(requests_df).first().ips_estimate
    )
    assert distinct_estimate == pytest.approx(0.992 * total, rel=0.05)
    assert (
        abs(sketches.estimate_size_quantiles(requests_df).first().p95 - 2**60 - 380_000)
        <= 2000
    )

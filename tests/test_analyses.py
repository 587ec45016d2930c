"""Test analyses on synthetic traffic with hand-computed expected results."""

import pytest

from logwake.analyses import incidents, reliability, security, traffic
from logwake.operators.parsing import parse_requests
from logwake.sources.pacing import simulate_realtime_feed
from logwake.sources.tables import SCHEMAS
from tests.logs import (
    BASE_TIME,
    at,
    make_df,
    line,
    make_requests_df,
    collect_sorted_rows,
)

HOUR = 3600


def make_access_log_df(spark, **lines_by_server):
    """Build an access log DataFrame with one file per server, shipped the day after ``BASE_TIME``."""
    server_lines = [
        (server, text) for server, lines in lines_by_server.items() for text in lines
    ]
    shipped_date = at(24 * HOUR).date()
    rows = [
        (n, f"{server}.log", server, shipped_date, text)
        for n, (server, text) in enumerate(server_lines)
    ]
    return make_df(spark, rows, SCHEMAS["access_log"])


def test_simulated_feed_waits_for_event_time_and_preserves_line_order(spark):
    log_df = make_access_log_df(
        spark, web1=["junk", line(899), line(905), line(890), None], web2=[line(10)]
    )
    first_batch = int(BASE_TIME.timestamp()) // 900
    feed_df = simulate_realtime_feed(log_df).selectExpr(
        "msg_id", f"batch_no - {first_batch}", "received_at"
    )
    expected = [(0, 899), (0, 899), (1, 905), (1, 905), (1, 905), (0, 10)]
    assert [row[1:] for row in collect_sorted_rows(feed_df)] == expected


@pytest.mark.parametrize("id_step", [1, 40_000, 2**45])
def test_future_timestamp_does_not_delay_feed_regardless_of_id_spacing(spark, id_step):
    future_line = line(10 * 365 * 24 * HOUR)
    log_df = make_access_log_df(
        spark,
        web1=["junk", future_line, line(9), future_line, line(5), line(20)],
        web2=["junk"],
    )
    feed_df = simulate_realtime_feed(
        log_df.withColumn("line_id", log_df.line_id * id_step)
    )
    assert [row[2] for row in collect_sorted_rows(feed_df)] == [
        9,
        9,
        9,
        9,
        9,
        20,
        24 * HOUR,
    ]


def test_root_cause_candidates_are_overrepresented_relative_to_baseline(spark):
    busy_lines = [line(-HOUR)] * 92 + [line(0, 500)] * 3 + [line(60, 500)] * 2
    quiet_lines = [line(61, 503, url=f"/order/{order_id}") for order_id in range(3)]
    candidates_df = incidents.find_root_cause_candidates(
        parse_requests(make_access_log_df(spark, busy=busy_lines, quiet=quiet_lines))
    )
    assert collect_sorted_rows(candidates_df) == [
        (0, "route", "/order/:id", 3, 3 / 8, 0.03),
        (0, "server", "quiet", 3, 3 / 8, 0.03),
    ]


def test_burn_rate_alert_requires_sustained_errors_and_clears_on_recovery(spark):
    counts_by_second = {
        0: (100, 0),
        300: (1, 1),
        600: (0, 9),
        900: (0, 20),
        2700: (10, 0),
    }
    lines = [
        log_line
        for second, (successes, failures) in counts_by_second.items()
        for log_line in [line(second)] * successes + [line(second, 500)] * failures
    ]
    burn_df = reliability.compute_error_budget_burn(make_requests_df(spark, lines))
    alerts = [
        alert for _, alert in collect_sorted_rows(burn_df.select("start_time", "alert"))
    ]
    assert alerts == [None, None, "slow", "fast", None]


def test_server_is_outlier_only_when_peers_are_healthy(spark):
    outage_lines = [line(HOUR, 500)] * 10 + [line(HOUR)] * 10
    unhealthy_lines = (
        [line(0, 500)] * 10 + [line(0)] * 10 + outage_lines + [line(2 * HOUR, 500)] * 9
    )
    log_df = make_access_log_df(
        spark, sick=unhealthy_lines, well=[line(0)] * 80 + outage_lines
    )
    outliers = collect_sorted_rows(
        reliability.detect_server_outliers(parse_requests(log_df))
    )
    assert outliers == [("sick", 0, 20, 10, 0.5, 0.0, pytest.approx(0.5 / 0.075))]


def test_cache_savings_count_repeated_urls_within_ttl_window(spark):
    lines = [line(second, url="/a/1") for second in (0, 59, 60)]
    lines += [
        line(1, url="/a/2"),
        line(2, 404, url="/a/1"),
        line(3, url="/a/1", method="POST"),
    ]
    savings_df = traffic.estimate_cache_savings(
        make_requests_df(spark, lines), [60, 90]
    )
    assert collect_sorted_rows(savings_df) == [
        ("/a/:id", 60, 4, 40, 1, 0.25, 10),
        ("/a/:id", 90, 4, 40, 2, 0.5, 20),
    ]


def test_rate_limit_sliding_window_spans_hour_boundary(spark):
    seconds_by_ip = {
        "over": (HOUR - 30, HOUR, HOUR + 29),
        "within": (HOUR - 30, HOUR, HOUR + 30),
    }
    lines = [
        line(second, ip=ip)
        for ip, seconds in seconds_by_ip.items()
        for second in seconds
    ]
    violations_df = security.detect_rate_limit_violations(
        make_requests_df(spark, lines), limit=2
    )
    assert collect_sorted_rows(violations_df) == [("over", 1, HOUR + 29, 3, HOUR + 29)]


def test_successful_signin_ends_attack_and_is_flagged_only_within_timeout(spark):
    attempts = [(0, 401), (300, 401), (600, 200), (600, 401), (601, 401), (902, 200)]
    lines = [
        line(second, code, "a", "/account/signin", "POST") for second, code in attempts
    ]
    attacks_df = security.detect_signin_attacks(
        make_requests_df(spark, lines), min_refusals=2
    )
    assert collect_sorted_rows(attacks_df) == [
        ("a", 0, 0, 300, 2, True),
        ("a", 3, 600, 601, 2, False),
    ]

"""Boundary-value tests for named queries, using synthetic traffic and hand-computed results."""

import pytest

from logwake.plans.catalog import all_plans
from tests.logs import at, line, collect_sorted_rows, write_tables

HOUR, DAY = 3600, 86_400
WEEK = 7 * DAY


def date_at_offset(days):
    return at(days * DAY).date()


def pay(second, ip="10.0.0.1", code=200):
    return line(second, code, ip, "/checkout/pay", "POST")


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that collects a named query's rows, given web1/web2 logs and other tables."""

    def run_query(query_name, web1=(), web2=(), **tables):
        server_lines = [("web1", text) for text in web1] + [
            ("web2", text) for text in web2
        ]
        log_rows = [
            (n, f"{server}.log", server, date_at_offset(30), text)
            for n, (server, text) in enumerate(server_lines)
        ]
        data_dir = write_tables(tmp_path, access_log=log_rows, **tables)
        return collect_sorted_rows(all_plans()[query_name].run(spark, data_dir))

    return run_query


def test_rollup_sums_requests_and_counts_distinct_ips(answer):
    web1_lines = [
        line(0, 299, "a"),
        line(DAY - 1, 300, "a", size="-"),
        line(DAY, 200, "b"),
    ]
    assert answer("traffic_rollup", web1_lines, [line(5, 200, "a")]) == [
        (0, None, None, None, 4, 2, 30),
        (1, date_at_offset(0), None, None, 3, 1, 20),
        (1, date_at_offset(1), None, None, 1, 1, 10),
        (2, date_at_offset(0), "web1", None, 2, 1, 10),
        (2, date_at_offset(0), "web2", None, 1, 1, 10),
        (2, date_at_offset(1), "web1", None, 1, 1, 10),
        (3, date_at_offset(0), "web1", 2, 1, 1, 10),
        (3, date_at_offset(0), "web1", 3, 1, 1, 0),
        (3, date_at_offset(0), "web2", 2, 1, 1, 10),
        (3, date_at_offset(1), "web1", 2, 1, 1, 10),
    ]


def test_moving_average_spans_15_minutes_across_midnight(answer):
    lines = [line(DAY - 1, 404)] * 15 + [line(DAY + HOUR, 403), line(3 * DAY)]
    metrics_by_minute = {row[0]: row[1:] for row in answer("traffic_per_minute", lines)}
    assert len(metrics_by_minute) == 3 * 1440 and 2 * DAY not in metrics_by_minute
    assert metrics_by_minute[DAY - 120] == (0, 0, 0, 0)
    assert metrics_by_minute[DAY - 60] == (15, 15, 150, 1)
    assert (metrics_by_minute[DAY + 13 * 60], metrics_by_minute[DAY + 14 * 60]) == (
        (0, 0, 0, 1),
        (0, 0, 0, 0),
    )
    assert metrics_by_minute[DAY + HOUR] == (1, 0, 10, 1 / 15)


def test_nonzero_p95_requires_15_active_slots_and_peak_ties_resolve_to_earliest(answer):
    slot_lines = [line(300 * slot, size=100 + slot) for slot in range(15)]
    peak_lines = [line(second, size="-") for second in (600, 299, 299)]
    assert answer("server_peak_load", slot_lines + peak_lines, slot_lines[1:]) == [
        ("web1", date_at_offset(0), 18, 299, 2, 100),
        ("web2", date_at_offset(0), 14, 300, 1, 0),
    ]


def test_network_lookup_uses_longest_prefix_match_then_lowest_id(answer):
    cidr_blocks = ["10.0.0.0/8", "10.1.2.77/25", "10.1.2.0/25", "10.1.2.128/33", None]
    networks = [
        (network_id, cidr, None) for network_id, cidr in enumerate(cidr_blocks, start=1)
    ]
    ips = ["10.1.2.127", "10.1.2.128", "10.255.255.255", "11.0.0.0", "10.1.2.256"]
    assert answer(
        "traffic_by_network", [line(0, 500, ip) for ip in ips], networks=networks
    ) == [
        (None, None, None, 2, 2, 2),
        (1, "10.0.0.0/8", None, 2, 2, 2),
        (2, "10.1.2.77/25", None, 1, 1, 1),
    ]


def test_link_is_broken_only_strictly_after_last_success(answer):
    events = [
        (5, 304, "/gone"),
        (5, 404, "/gone"),
        (6, 404, "/gone?x"),
        (9, 301, "/gone"),
    ]
    events += [
        (5, 404, "/tie"),
        (5, 200, "/tie"),
        (1, 404, "/never"),
        (2, 404, "/never"),
    ]
    lines = [line(second, code, url=url) for second, code, url in events]
    lines += [line(3, 200, url="/never", method="POST")]
    assert answer("broken_links", lines) == [
        ("/gone", 5, 6, 1, 1),
        ("/never", None, 1, 2, 1),
    ]


def test_retry_is_matched_1_to_60_seconds_after_failure(answer):
    lines = [line(0, 500), line(0, 200), line(60, 500), line(60, 200), line(121, 200)]
    lines += [
        line(0, 500, url="/a"),
        line(1, url="/a?x"),
        line(1, url="/a", method="POST"),
    ]
    assert answer("retry_outcomes", lines, [line(1, 404, url="/a")]) == [
        (0, 2, 500, 60),
        (2, None, None, None),
        (5, 8, 404, 1),
    ]


def test_weekly_active_clients_window_covers_7_calendar_days(answer):
    visits = [(0, "a"), (DAY - 1, "b"), (DAY, "b"), (6 * DAY, "c"), (WEEK, "d")]
    assert answer("active_clients", [line(second, ip=ip) for second, ip in visits]) == [
        (date_at_offset(0), 2, 2, 0, 2),
        (date_at_offset(1), 1, 0, 1, 2),
        (date_at_offset(6), 1, 1, 0, 3),
        (date_at_offset(7), 1, 1, 1, 3),
    ]


def test_retention_cohorts_use_calendar_days(answer):
    visits = [
        (DAY - 1, "a"),
        (DAY, "a"),
        (DAY + 1, "a"),
        (0, "b"),
        (40 * DAY, "b"),
        (DAY, "c"),
    ]
    assert answer(
        "retention_cohorts", [line(second, ip=ip) for second, ip in visits]
    ) == [
        (date_at_offset(0), 0, 2, 2, 1),
        (date_at_offset(0), 1, 1, 2, 0.5),
        (date_at_offset(0), 40, 1, 2, 0.5),
        (date_at_offset(1), 0, 1, 1, 1),
    ]


def test_session_start_and_end_are_inclusive(answer):
    seconds_by_ip = {"a": (10, 20), "b": (20, 30), "c": (31,), "d": (3000, 4800, 6601)}
    lines = [
        line(second, ip=ip)
        for ip, seconds in seconds_by_ip.items()
        for second in seconds
    ]
    assert answer("concurrent_sessions", lines) == [(0, 4, 2, 20), (HOUR, 2, 1, HOUR)]


def test_only_page_views_extend_a_visit(answer):
    views = [(0, "/a"), (1800, "/b"), (2500, "/static/x"), (3601, "/a")]
    lines = [line(second, url=url) for second, url in views]
    lines += [line(0, ip="b", url="/a"), line(0, 304, "b", "/b")]
    assert answer("page_engagement", lines) == [
        ("/a", 3, 2, 3, 1, 1, 900),
        ("/b", 2, 2, 0, 2, 0, None),
    ]


def test_last_touch_attribution_window_is_one_week_inclusive(answer):
    touches = [
        line(0, url=f"/?campaign={campaign}") for campaign in ("lost", "won", "")
    ]
    purchases = [*map(pay, (-1, 0, WEEK, WEEK + 1)), pay(5, "b"), pay(5, code=500)]
    assert answer("campaign_attribution", purchases + touches) == [
        (None, 0, 3, 2),
        ("lost", 1, 0, 0),
        ("won", 1, 2, 1),
    ]


def test_log_gap_exceeds_900_seconds_and_excludes_endpoints(answer):
    web1_lines = map(line, (0, 900, 1801))
    web2_lines = map(line, (900, 901, 901, 1800, 1801))
    assert answer("server_silences", web1_lines, web2_lines) == [
        ("web1", 900, 1801, 901, 3)
    ]


def test_late_event_is_dropped_when_window_ends_at_watermark(answer):
    arrivals = [
        (0, 70, 404),
        (0, 0, 404),
        (1, 9, 404),
        (1, 9, 500),
        (1, 10, 404),
        (1, 70, 404),
    ]
    feed_rows = [
        (n, 0, at(arrival_second), None, line(*event))
        for n, (arrival_second, *event) in enumerate(arrivals)
    ]
    assert answer("lateness_allowance_loss", log_feed=feed_rows) == [
        (0, 6, 3, 3),
        (10, 6, 3, 3),
        (60, 6, 2, 2),
        *((allowed_lateness, 6, 0, 0) for allowed_lateness in (300, 900, 3600)),
    ]


def test_first_payment_or_removal_in_session_determines_basket_outcome(answer):
    def make_add_line(second, product_id, ip="10.0.0.1", code=201):
        return line(second, code, ip, f"/basket/add?id={product_id}", "POST")

    def make_remove_line(second, product_id):
        return line(second, 204, url=f"/api/basket/{product_id}", method="DELETE")

    lines = [
        pay(0),
        make_add_line(0, 1),
        make_add_line(0, 1),
        make_add_line(0, 2),
        make_remove_line(1, 1),
        make_remove_line(1, "02"),
        pay(1801),
    ]
    lines += [
        make_remove_line(1802, 2),
        make_add_line(0, "x"),
        make_add_line(0, 1, code=300),
        make_add_line(0, 3, "b"),
        pay(1801, "b"),
    ]
    lines += [
        make_add_line(0, 3, "c"),
        pay(1800, "c", 503),
        make_add_line(1800, 3, "c"),
        line(3601, 500, "c"),
    ]
    assert answer("basket_outcomes", lines) == [
        ("1", 2, 0, 2, 0, 0),
        ("2", 1, 1, 0, 0, 0),
        ("3", 3, 0, 0, 3, 1),
    ]

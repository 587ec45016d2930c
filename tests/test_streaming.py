"""Tests for streaming jobs on replayed feeds: late data, restarts and result updates."""

import math
from functools import partial
from pathlib import Path

import pytest

from logwake.jobs.live import run_error_monitor
from logwake.session import shuffle_partitions, temporary_settings
from logwake.sources import text
from logwake.sources.replay import Replay
from logwake.sources.tables import SCHEMAS
from logwake.storage import get_shared_folder
from logwake.streaming import (
    alerts,
    monitor,
    newcomers,
    reports,
    senders,
    visitors,
    writers,
)
from tests.logs import (
    at,
    make_df,
    line,
    make_requests_df,
    collect_sorted_rows,
    write_log,
)

# (event time in seconds, status code) pairs, one list per micro-batch.
LATE_EVENT_BATCHES = [
    [(1, 404), (9, 404), (10, 500), (5, 200)],
    [(3, 404), (200, 500)],
    [(4, 404)],
    [(5, 404), (135, 404), (141, 404)],
    [(900, 200)],
    [(901, 200)],
    [(142, 404)],
]


def make_replay(spark, *batches):
    messages = [
        (batch_id, value) for batch_id, batch in enumerate(batches) for value in batch
    ]
    rows = [
        (msg_id, batch_id, at(0), "web1", value)
        for msg_id, (batch_id, value) in enumerate(messages)
    ]
    return Replay(make_df(spark, rows, SCHEMAS["log_feed"]))


def make_late_event_replay(spark):
    return make_replay(
        spark, *([line(*event) for event in batch] for batch in LATE_EVENT_BATCHES)
    )


def collect_batch_snapshots(replay, job, table):
    """Return the stored rows after each micro-batch, restarting the job for every batch."""
    snapshots = []
    for batch in replay.as_recorded():
        replay.play(job, [batch])
        snapshots.append(collect_sorted_rows(replay.store(table).read()))
    return snapshots


def test_late_events_update_open_windows_and_only_errors_advance_watermark(spark):
    replay = make_late_event_replay(spark)
    replay.play(monitor.start_update_log, replay.as_recorded())
    assert collect_sorted_rows(
        replay.store(monitor.UPDATE_LOG).read().drop("end_time")
    ) == [
        (0, 0, "404", 2, 1),
        (0, 10, "500", 1, 2),
        (1, 0, "404", 3, 1),
        (1, 200, "500", 1, 2),
        (2, 0, "404", 4, 1),
        (3, 140, "404", 1, 1),
        (6, 140, "404", 2, 1),
    ]


def test_restart_preserves_store_state_and_watermark(spark, capsys):
    replay = make_late_event_replay(spark)
    batches = replay.as_recorded()
    for run_batches in (batches[:3], batches[3:], []):
        replay.play(monitor.start_error_monitor, run_batches)
    assert collect_sorted_rows(replay.store(monitor.ERROR_WINDOWS).read()) == [
        (0, 10, "404", 4),
        (10, 20, "500", 1),
        (140, 150, "404", 2),
        (200, 210, "500", 1),
    ]
    open_windows_df = monitor.read_open_windows(spark, replay.checkpoint)
    assert collect_sorted_rows(open_windows_df) == [
        (140, 150, "404", 2),
        (200, 210, "500", 1),
    ]
    output = capsys.readouterr().out
    assert [batch_id for batch_id in range(7) if f"by batch {batch_id}" in output] == [
        0,
        1,
        2,
        3,
        6,
    ]


@pytest.mark.parametrize(
    ("keep_store", "older"), [(False, []), (True, [(-60, 0, "503", 7)])]
)
def test_fresh_start_resets_store_unless_keep_store_is_set(spark, keep_store, older):
    replay = make_replay(
        spark, [line(0, 503), line(59, 503), line(1, 404), None, "junk"]
    )
    store = replay.store(monitor.ERROR_WINDOWS)
    store.overwrite(make_df(spark, [(at(-60), at(0), "503", 7)], store.table.columns))
    job = partial(
        monitor.start_error_monitor,
        window_seconds=60,
        codes=[503],
        keep_store=keep_store,
    )
    replay.play(job, replay.as_recorded())
    assert collect_sorted_rows(store.read()) == [*older, (0, 60, "503", 2)]


def test_late_events_merge_then_retract_alerts_across_midnight(spark):
    replay = make_replay(
        spark,
        [line(-10, 500)] * 5 + [line(10, 500)] * 6,
        [line(0, 500)] * 5,
        [line(-290, 500)] * 60,
    )
    assert collect_batch_snapshots(
        replay, alerts.start_spike_alerts, alerts.ALERTS
    ) == [
        [("500", -10, 0, 5, 5, False), ("500", 10, 20, 6, 6, False)],
        [("500", -10, 20, 16, 6, False), ("500", 10, 20, 6, 6, True)],
        [
            ("500", -290, -280, 60, 60, False),
            ("500", -10, 20, 16, 6, True),
            ("500", 10, 20, 6, 6, True),
        ],
    ]


def test_longest_possible_spike_fits_in_alert_recompute_range():
    min_spike_counts = [5]
    while min_spike_counts[-1] < 2**63:
        min_spike_counts.append(max(5, sum(min_spike_counts[-30:]) // 10 + 1))
    assert (len(min_spike_counts) + 31) * 10 < alerts.REACH_SECONDS


def test_ip_entering_top_k_includes_earlier_requests(spark):
    replay = make_replay(
        spark, [line(ip="a")] * 3 + [line(ip="b")] * 2, [line(299, ip="b")] * 2
    )
    job = partial(reports.start_top_ips, k=1, lateness_seconds=60)
    snapshots = collect_batch_snapshots(replay, job, reports.LIVE_TOP_IPS)
    assert snapshots == [[(0, 1, "a", 3)], [(0, 1, "b", 4)]]


def test_late_request_merges_two_sessions(spark):
    replay = make_replay(spark, [line(0), line(3600, 404)], [line(1800)])
    snapshots = []
    for batch in replay.as_recorded():
        replay.play(partial(visitors.start_sessions, lateness_seconds=7200), [batch])
        slots_df = replay.store(visitors.SESSION_SLOTS).read()
        snapshots.append(collect_sorted_rows(visitors.merge_session_slots(slots_df)))
    assert snapshots == [
        [("10.0.0.1", 0, 0, 1, 0, 10), ("10.0.0.1", 3600, 3600, 1, 1, 10)],
        [("10.0.0.1", 0, 3600, 3, 1, 30)],
    ]


def test_failed_payment_is_stored_immediately_and_recovered_with_zero_lateness(spark):
    def make_payment_line(second, code, ip="a"):
        return line(second, code, ip, "/checkout/pay", "POST")

    unrelated_payment = make_payment_line(598, 200, "b")
    replay = make_replay(
        spark,
        [make_payment_line(299, 502), unrelated_payment],
        [unrelated_payment],
        [make_payment_line(599, 200)],
    )
    job = partial(visitors.start_failed_payments, lateness_seconds=0)
    assert collect_batch_snapshots(replay, job, visitors.FAILED_PAYMENTS) == [
        [("a", 299, None)],
        [("a", 299, None)],
        [("a", 299, 599)],
    ]


def test_combined_status_serves_history_before_first_batch(spark):
    replay = make_replay(spark, [line(0, 404)])
    job = partial(
        reports.start_combined_status, history=make_requests_df(spark, [line(0)])
    )
    store = replay.store(reports.COMBINED_STATUS)
    replay.play(job, [])
    assert collect_sorted_rows(store.read()) == [(200, 1, 0, 1, 1.0)]
    for run_batches in (replay.as_recorded(), []):
        replay.play(job, run_batches)
        assert collect_sorted_rows(store.read()) == [
            (200, 1, 0, 1, 0.5),
            (404, 0, 1, 1, 0.5),
        ]


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (monitor.start_replay_guard, monitor.ERROR_WINDOWS, "count"),
        (reports.start_sliding_error_rate, reports.ERROR_RATES, "events"),
        (visitors.start_client_estimates, visitors.CLIENT_ESTIMATES, "requests"),
    ],
)
def test_events_beyond_allowed_lateness_are_dropped(spark, job, table, column):
    replay = make_replay(
        spark, [line(0, 404), line(1000, 404)], ["junk"], [line(1, 404)]
    )
    replay.play(partial(job, lateness_seconds=60), replay.as_recorded())
    assert collect_sorted_rows(
        replay.store(table).read().select(column).distinct()
    ) == [(1,)]


def test_monitor_limits_state_partitions_despite_high_shuffle_partitions(
    spark, tmp_path
):
    write_log(tmp_path / "in/one.log", [line(0, 404)])
    source, target, checkpoint = (
        str(tmp_path / name) for name in ("in", "out", "record")
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        stored_df = run_error_monitor(spark, source, target, checkpoint, drain=True)
        assert shuffle_partitions(spark) == 5000
    assert collect_sorted_rows(stored_df) == [(0, 10, "404", 1)]
    state_metadata_df = spark.read.load(checkpoint, format="state-metadata")
    assert collect_sorted_rows(state_metadata_df.select("numPartitions")) == [
        (writers.SMALL_STATE_PARTITIONS,)
    ]


def test_monitor_prints_all_updates_in_large_batch(spark, capsys):
    replay = make_replay(
        spark, [line(10 * window, 404) for window in reversed(range(1500))]
    )
    replay.play(monitor.start_error_monitor, replay.as_recorded())
    printed_rows = [
        row for row in capsys.readouterr().out.splitlines() if " 404 " in row
    ]
    assert len(printed_rows) == 1500 and printed_rows == sorted(printed_rows)


def test_per_ip_state_uses_rocksdb_in_replay_and_deployment(spark, tmp_path):
    replay = make_replay(spark, [line(0)], [line(5, 404)])
    replay.play(visitors.start_sessions, replay.as_recorded())
    sessions_df = visitors.merge_session_slots(
        replay.store(visitors.SESSION_SLOTS).read()
    )
    assert collect_sorted_rows(sessions_df) == [("10.0.0.1", 0, 5, 2, 1, 20)]

    write_log(tmp_path / "in/one.log", [line(0)])
    source, target, checkpoint = (
        str(tmp_path / name) for name in ("in", "out", "record")
    )
    query = visitors.start_sessions(
        text.stream_files(spark, source), target, checkpoint
    )
    writers.await_query(query, drain=True)
    for checkpoint_dir in (replay.checkpoint.removeprefix("file:"), checkpoint):
        assert "RocksDB" in Path(checkpoint_dir, "offsets/0").read_text()


def test_restart_reuses_history_and_batches_clean_up_temp_files(spark):
    known_client_line = line(ip="old")
    replay = make_replay(
        spark,
        [known_client_line, line(ip="new")],
        [line(5, 404, "new"), known_client_line],
    )
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    entries_before = set(shared_dir.iterdir())
    for batch, known_ip in zip(replay.as_recorded(), ("old", "new")):
        history_df = make_requests_df(spark, [line(ip=known_ip)])
        replay.play(partial(newcomers.start_new_clients, history=history_df), [batch])
    stored_df = replay.store(newcomers.NEW_CLIENTS).read()
    assert collect_sorted_rows(stored_df) == [("new", 0, 5, 2, 1)]
    assert set(shared_dir.iterdir()) == entries_before


def test_history_is_read_once_and_known_ips_keep_only_sentinel_state(spark):
    replay = make_replay(
        spark, [line(ip="new")], [line(5, ip="old"), line(-9, 500, "new")]
    )
    history_df = make_requests_df(spark, [line(ip="old"), line(ip="gone")])
    queries = []

    def start_job(*args):
        queries.append(newcomers.start_new_clients(*args, history=history_df))
        return queries[0]

    replay.play(start_job, replay.as_recorded())
    sources = [
        source for progress in queries[0].recentProgress for source in progress.sources
    ]
    assert (
        sum(source.numInputRows for source in sources if "known" in source.description)
        == 2
    )
    state_df = spark.read.load(replay.checkpoint, format="statestore")
    sentinel = (-math.inf, math.inf, math.inf, math.inf)
    request_counts = (
        (row.key.ip, None if row.value == sentinel else row.value[2])
        for row in state_df.collect()
    )
    assert sorted(request_counts) == [
        ("gone", None),
        ("new", 2),
        ("old", None),
    ]
    assert collect_sorted_rows(replay.store(newcomers.NEW_CLIENTS).read()) == [
        ("new", -9, 0, 2, 1)
    ]


def test_new_client_totals_use_native_aggregation(spark):
    # Synthetic timestamps simulate extreme clock skew.
    past_line, future_line = (
        line(1, 500, "OLD").replace("2025", year) for year in ("1925", "9999")
    )
    replay = make_replay(
        spark,
        [line(3, 404, "old"), line(7, ip="new"), future_line],
        [line(-9, 500, "old"), line(2, ip="new"), line(2, ip="new"), past_line],
    )
    history_df = make_requests_df(spark, [line(ip="old")])
    queries = []

    def start_job(*args):
        queries.append(newcomers.start_new_clients(*args, history=history_df))
        return queries[0]

    replay.play(start_job, replay.as_recorded())
    first_seen, last_seen = (
        (at(1).replace(year=year) - at(0)).total_seconds() for year in (1925, 9999)
    )
    stored_df = replay.store(newcomers.NEW_CLIENTS).read()
    assert collect_sorted_rows(stored_df) == [
        ("OLD", first_seen, last_seen, 2, 2),
        ("new", 2, 7, 3, 0),
    ]
    state_operators = (
        operator
        for progress in queries[0].recentProgress
        for operator in progress.stateOperators
    )
    assert {operator.operatorName for operator in state_operators} == {"stateStoreSave"}


def test_heartbeats_detect_sender_stall_and_recovery(spark):
    arrivals = [(0, 0, "a"), (0, 0, None), (1, 301, "a"), (2, 302, None)]
    rows = [
        (msg_id, batch_id, at(second), sender, None)
        for msg_id, (batch_id, second, sender) in enumerate(arrivals)
    ]
    replay = Replay(make_df(spark, rows, SCHEMAS["log_feed"]))
    assert collect_batch_snapshots(
        replay, senders.start_heartbeats, senders.HEARTBEATS
    )[1:] == [
        [(None, 1, 0, 301, True), ("a", 2, 301, 0, False)],
        [(None, 2, 302, 0, False), ("a", 2, 301, 1, False)],
    ]


def test_replay_restores_session_config(spark):
    conf_before = spark.conf.getAll
    replay = make_replay(spark, [line()])
    replay.play(reports.start_status_report, replay.as_recorded())
    assert spark.conf.getAll == conf_before


def test_tcp_uri_creates_socket_source(spark, capsys):
    """Only the plan is built: nothing connects until a query starts."""
    counts_df = monitor.running_error_counts(
        text.stream_lines(spark, "tcp://feed.example:9000")
    )
    counts_df.explain(extended=True)
    assert (
        counts_df.isStreaming
        and "host=feed.example, port=9000" in capsys.readouterr().out
    )
    with pytest.raises(ValueError, match="host:port"):
        text.stream_lines(spark, "tcp://feed.example")

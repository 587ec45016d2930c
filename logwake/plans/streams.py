"""Plans that replay the recorded feed through the streaming jobs and read back their output.

Jobs whose results depend on arrival time process the recorded micro-batches one at a time. The
others catch up in a few larger micro-batches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from logwake.jobs.live import run_error_monitor
from logwake.plans.inputs import export_text_files, read_feed_lines, read_log_requests
from logwake.plans.terms import (
    TOTAL_BYTES,
    IS_ERROR,
    IS_FAILURE,
    STATUS_LABEL_OR_DEFAULT,
    COMMON_CTES,
    period_start_sql,
    epoch_to_timestamp_sql,
    rounded_ratio_sql,
)
from logwake.sinks import Table
from logwake.sources.replay import Replay, StreamingJob
from logwake.sources.tables import read_table
from logwake.storage import new_shared_path
from logwake.streaming import (
    alerts,
    archive,
    monitor,
    newcomers,
    reports,
    senders,
    visitors,
)

# Number of micro-batches the recorded feed is split into for a catch-up replay.
CATCH_UP_BATCHES = 3

# Last recorded batch processed before stopping, for plans that stop and restart a job.
LAST_BATCH_BEFORE_STOP = 3


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error monitor's final store after a fresh start, which clears earlier results."""
    replay = Replay(read_feed_lines(spark, data_dir))
    store = replay.store(monitor.ERROR_WINDOWS)
    store.overwrite(read_table(spark, data_dir, "stored_errors"))
    replay.play(monitor.start_error_monitor, replay.as_recorded())
    return store.read()


STREAM_ERROR_MONITOR_SQL = f"""{COMMON_CTES}
SELECT start_time, end_time, code, count(*) AS count FROM monitored WHERE kept GROUP BY ALL"""


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's store after a mid-feed stop and restart, with no lateness limit."""
    job = partial(monitor.start_error_monitor, lateness_seconds=None)
    return _run_replay_with_restart(spark, data_dir, job, monitor.ERROR_WINDOWS)


STREAM_RESTART_SQL = f"{COMMON_CTES} SELECT * EXCLUDE (win) FROM feed_error_counts"


def stream_socket_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor's TCP-to-MongoDB entry point with a file source and sink instead.

    No connection is opened. The source is a directory of the feed's raw lines, all of which
    arrive at once, and the target is also a directory.
    """
    source = export_text_files(read_feed_lines(spark, data_dir))
    target = new_shared_path(spark, "monitor")
    return run_error_monitor(spark, source, target, drain=True)


STREAM_SOCKET_MONITOR_SQL = STREAM_RESTART_SQL


def stream_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's store after one uninterrupted run, with no lateness limit."""
    job = partial(monitor.start_error_monitor, lateness_seconds=None)
    return _run_catch_up_replay(spark, data_dir, job, monitor.ERROR_WINDOWS)


STREAM_TUMBLING_COUNTS_SQL = STREAM_RESTART_SQL


def stream_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every window count update emitted by the monitor, by micro-batch."""
    replay = Replay(read_feed_lines(spark, data_dir))
    job = partial(
        monitor.start_update_log, batch_number=lambda index: replay.batch_numbers[index]
    )
    replay.play(job, replay.as_recorded())
    return replay.store(monitor.UPDATE_LOG).read()


STREAM_UPDATE_LOG_SQL = f"""{COMMON_CTES}
SELECT batch_no, start_time, end_time, code,
    (sum(count(*)) OVER (PARTITION BY start_time, code ORDER BY batch_no))::BIGINT AS count,
    (row_number() OVER (PARTITION BY batch_no ORDER BY start_time, code))::INT AS position
FROM monitored WHERE kept GROUP BY batch_no, start_time, end_time, code"""


def stream_foreach_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and window range that each micro-batch sends to the monitor's sink."""
    return (
        stream_update_log(spark, data_dir)
        .groupBy("batch_no")
        .agg(
            count("*").alias("changes"),
            F.min("start_time").alias("oldest_window"),
            F.max("start_time").alias("newest_window"),
        )
    )


STREAM_FOREACH_BATCH_SQL = f"""
SELECT batch_no, count(*) AS changes, min(start_time) AS oldest_window,
    max(start_time) AS newest_window
FROM ({STREAM_UPDATE_LOG_SQL}) GROUP BY batch_no"""


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows that the monitor undercounts because late events were dropped."""
    feed_df = read_feed_lines(spark, data_dir)
    replay = Replay(feed_df)
    replay.play(monitor.start_error_monitor, replay.as_recorded())
    return monitor.find_undercounted_windows(
        feed_df, replay.store(monitor.ERROR_WINDOWS).read()
    )


STREAM_LATE_DATA_SQL = f"""{COMMON_CTES}
SELECT start_time, end_time, code, count(*) FILTER (kept) AS counted,
    count(*) FILTER (NOT kept) AS dropped
FROM monitored GROUP BY ALL HAVING dropped > 0"""


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized error windows, each written once after the watermark closed it."""
    return (
        _run_closed_windows_replay(spark, data_dir).store(monitor.CLOSED_WINDOWS).read()
    )


STREAM_CLOSED_WINDOWS_SQL = f"""{COMMON_CTES}
SELECT start_time, end_time, code, count(*) AS count FROM monitored
WHERE kept AND win + 10 <= (SELECT max(sec) - 60 FROM feed_errors) GROUP BY ALL"""


def stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error windows that remain open in the state store after the final watermark."""
    return monitor.read_open_windows(
        spark, _run_closed_windows_replay(spark, data_dir).checkpoint
    )


STREAM_WATERMARK_SQL = f"""{COMMON_CTES}
SELECT start_time, end_time, code, count(*) AS count FROM monitored
WHERE kept AND win + 10 > (SELECT max(sec) - 60 FROM feed_errors) GROUP BY ALL"""


def stream_replay_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per window after deduplicating redelivered messages."""
    return _run_catch_up_replay(
        spark, data_dir, monitor.start_replay_guard, monitor.ERROR_WINDOWS
    )


STREAM_REPLAY_GUARD_SQL = f"""{COMMON_CTES}
SELECT start_time, end_time, code, count(DISTINCT (msg_id, value)) AS count
FROM feed_errors GROUP BY ALL"""


def stream_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw feed across a stop and restart, and return the archived rows."""
    archive_df = _run_replay_with_restart(
        spark, data_dir, archive.start_archive, archive.FEED_ARCHIVE
    )
    return archive_df.drop("deliveries")


STREAM_LOG_LINES_SQL = """
SELECT msg_id, batch_no, make_timestamp(epoch_us(received_at)) AS received_at, server, value,
    make_timestamp(epoch_us(received_at))::DATE AS received_on
FROM log_feed"""


def stream_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status report, updated incrementally from the feed."""
    return _run_catch_up_replay(
        spark, data_dir, reports.start_status_report, reports.LIVE_STATUS
    )


STREAM_STATUS_REPORT_SQL = f"""{COMMON_CTES}
SELECT code, count(*) AS count, {STATUS_LABEL_OR_DEFAULT} AS description,
    {rounded_ratio_sql("count(*)", "sum(count(*)) OVER ()")} AS frequence
FROM feed_requests GROUP BY code"""


def history_and_live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a combined status report from the historical log files and the live feed."""
    job = partial(
        reports.start_combined_status, history=read_log_requests(spark, data_dir)
    )
    return _run_catch_up_replay(spark, data_dir, job, reports.COMBINED_STATUS)


HISTORY_AND_LIVE_STATUS_SQL = f"""{COMMON_CTES}
SELECT code, count(*) FILTER (NOT live) AS history_count, count(*) FILTER (live) AS live_count,
    count(*) AS count, {rounded_ratio_sql("count(*)", "sum(count(*)) OVER ()")} AS frequence
FROM (SELECT code, false AS live FROM requests UNION ALL SELECT code, true FROM feed_requests)
GROUP BY code"""


def stream_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's top ten IP addresses by request count for each five-minute window."""
    return _run_catch_up_replay(
        spark, data_dir, reports.start_top_ips, reports.LIVE_TOP_IPS
    )


STREAM_TOP_IPS_SQL = f"""{COMMON_CTES}
SELECT start_time,
    (row_number() OVER (PARTITION BY start_time ORDER BY count DESC, ip))::INT AS position,
    ip, count
FROM (
    SELECT {epoch_to_timestamp_sql(period_start_sql("sec", 300))} AS start_time, ip, count(*) AS count
    FROM feed_timed GROUP BY ALL)
QUALIFY position <= 10"""


def stream_sliding_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate over a one-minute window that slides every ten seconds."""
    return _run_catch_up_replay(
        spark, data_dir, reports.start_sliding_error_rate, reports.ERROR_RATES
    )


STREAM_SLIDING_ERROR_RATE_SQL = f"""{COMMON_CTES}
SELECT {epoch_to_timestamp_sql("win - back")} AS start_time, {epoch_to_timestamp_sql("win - back + 60")} AS end_time,
    count(*) AS events, count(*) FILTER (code IN ('404', '500')) AS errors,
    count(*) FILTER (code IN ('404', '500')) / count(*) AS error_rate
FROM feed_events, range(0, 60, 10) AS r(back) WHERE sec IS NOT NULL GROUP BY win - back"""


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error spike alerts that are still active at the end of the feed."""
    alerts_df = _run_catch_up_replay(
        spark, data_dir, alerts.start_spike_alerts, alerts.ALERTS
    )
    return alerts.filter_active_alerts(alerts_df)


STREAM_SPIKE_ALERTS_SQL = f"""{COMMON_CTES},
spikes AS (
    FROM feed_error_counts QUALIFY count >= 5 AND count * 10 > coalesce(sum(count) OVER (
        PARTITION BY code ORDER BY win RANGE BETWEEN 300 PRECEDING AND 1 PRECEDING), 0))
SELECT code, min(start_time) AS start_time, max(end_time) AS end_time, sum(count)::BIGINT AS errors,
    max(count) AS peak_count
FROM (SELECT *, win - 10 * row_number() OVER (PARTITION BY code ORDER BY win) AS alert FROM spikes)
GROUP BY code, alert"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed and return all sessions, including open ones, with their error counts."""
    slots_df = _run_catch_up_replay(
        spark, data_dir, visitors.start_sessions, visitors.SESSION_SLOTS
    )
    return visitors.merge_session_slots(slots_df)


STREAM_SESSIONS_SQL = f"""{COMMON_CTES}
SELECT ip, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS requests,
    count(*) FILTER ({IS_ERROR}) AS errors, {TOTAL_BYTES} AS bytes
FROM feed_in_sessions GROUP BY ip, visit"""


def stream_failed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed payment to its first successful retry within five minutes, if any."""
    return _run_catch_up_replay(
        spark, data_dir, visitors.start_failed_payments, visitors.FAILED_PAYMENTS
    )


STREAM_FAILED_PAYMENTS_SQL = f"""{COMMON_CTES},
payments AS (FROM feed_timed WHERE method = 'POST' AND path = '/checkout/pay')
SELECT f.ip, f.event_time AS failed_at, min(s.event_time) AS recovered_at
FROM (FROM payments WHERE {IS_FAILURE}) AS f LEFT JOIN (FROM payments WHERE code = 200) AS s
    ON s.ip = f.ip AND s.sec > f.sec AND s.sec <= f.sec + 300
GROUP BY ALL"""


def stream_new_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP addresses in the feed that do not appear in the historical log files."""
    job = partial(
        newcomers.start_new_clients, history=read_log_requests(spark, data_dir)
    )
    return _run_catch_up_replay(spark, data_dir, job, newcomers.NEW_CLIENTS)


STREAM_NEW_CLIENTS_SQL = f"""{COMMON_CTES}
SELECT ip, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS requests,
    count(*) FILTER ({IS_ERROR}) AS errors
FROM feed_timed ANTI JOIN requests USING (ip) GROUP BY ip"""


def stream_approx_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active IPs and IPs with errors, per minute."""
    return _run_catch_up_replay(
        spark, data_dir, visitors.start_client_estimates, visitors.CLIENT_ESTIMATES
    )


def stream_sender_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each server's last message was received and whether the server has stalled."""
    return _run_catch_up_replay(
        spark, data_dir, senders.start_heartbeats, senders.HEARTBEATS
    )


STREAM_SENDER_HEARTBEATS_SQL = """
SELECT server, lines, last_heard, max(sec) OVER () - sec AS silent_seconds,
    silent_seconds > 300 AS stalled
FROM (
    SELECT server, count(*) AS lines, make_timestamp(epoch_us(max(received_at))) AS last_heard,
        floor(epoch(last_heard))::BIGINT AS sec
    FROM log_feed GROUP BY server)"""


def _run_catch_up_replay(
    spark: SparkSession, data_dir: str, job: StreamingJob, table: Table
) -> DataFrame:
    replay = Replay(read_feed_lines(spark, data_dir))
    replay.play(job, replay.in_parts(CATCH_UP_BATCHES))
    return replay.store(table).read()


def _run_replay_with_restart(
    spark: SparkSession, data_dir: str, job: StreamingJob, table: Table
) -> DataFrame:
    replay = Replay(read_feed_lines(spark, data_dir))
    batches_before_stop = [
        batch_no
        for batch_no in replay.batch_numbers
        if batch_no <= LAST_BATCH_BEFORE_STOP
    ]
    replay.play(job, [batches_before_stop])
    replay.play(job, [replay.batch_numbers[len(batches_before_stop) :]])
    return replay.store(table).read()


def _run_closed_windows_replay(spark: SparkSession, data_dir: str) -> Replay:
    """Run the closed-windows job, ending with an empty micro-batch to apply the final watermark."""
    replay = Replay(read_feed_lines(spark, data_dir))
    replay.play(monitor.start_closed_windows, [*replay.as_recorded(), []])
    return replay

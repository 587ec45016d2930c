"""Plans that run each table maintenance job against a new target and read back the result."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from logwake.analyses.windows import count_per_window
from logwake.jobs import (
    compaction,
    incremental,
    landing,
    mart,
    masking,
    retention,
    robots,
)
from logwake.jobs.backfill import backfill_error_windows
from logwake.operators.parsing import parse_error_events, filter_timestamped_requests
from logwake.plans.inputs import (
    read_feed_lines,
    export_log_as_text,
    read_log_lines,
    read_log_requests,
)
from logwake.plans.terms import (
    TOTAL_BYTES,
    STATUS_LABEL_OR_DEFAULT,
    COMMON_CTES,
    rounded_ratio_sql,
)
from logwake.sinks import open_store
from logwake.sources.replay import Replay
from logwake.sources.tables import RAW_LINE_OPTIONS, read_table
from logwake.storage import new_shared_path
from logwake.streaming.archive import FEED_ARCHIVE, start_archive
from logwake.streaming.monitor import ERROR_WINDOWS

# Inclusive shipped_on cutoff for each scheduled run.
RUN_DATES = (datetime.date(2025, 10, 27), datetime.date(2025, 11, 3), datetime.date.max)

# Earliest date for which request-level detail is retained.
RETENTION_CUTOFF = datetime.date(2025, 11, 3)

# Earliest archive date that is still receiving messages.
FIRST_OPEN_DAY = datetime.date(2025, 11, 11)

# Exclusive reviewed_on cutoff for the verdicts applied in each bot-filtering run.
VERDICT_CUTOFFS = (datetime.date(2025, 11, 15), datetime.date.max)

_RUN_VALUES_SQL = ", ".join(
    f"({run}, DATE '{date}')" for run, date in enumerate(RUN_DATES, start=1)
)


def land_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log files into a date-partitioned table and summarize each partition."""
    landed = landing.land_logs(
        spark, export_log_as_text(spark, data_dir), new_shared_path(spark, "landed")
    )
    return landing.summarize_landed_requests(landed)


LAND_LOGS_SQL = f"""{COMMON_CTES}
SELECT log_date, count(*) AS requests, count(DISTINCT ip) AS ips, {TOTAL_BYTES} AS bytes,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM requests GROUP BY log_date"""


def land_logs_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log files incrementally and count the requests and files added per run and date."""
    landed = _run_incremental_loads(
        read_log_lines(spark, data_dir), incremental.land_new_files
    )
    return landed.groupBy("run", "log_date").agg(
        count("*").alias("requests"), count_distinct("log_file").alias("files")
    )


LAND_LOGS_INCREMENTAL_SQL = f"""{COMMON_CTES}, runs(run, up_to) AS (VALUES {_RUN_VALUES_SQL})
SELECT run, log_date, count(*) AS requests, count(DISTINCT log_file) AS files
FROM requests ASOF JOIN runs ON shipped_on <= up_to GROUP BY ALL"""


def status_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the status report after each incremental run."""
    return _run_incremental_loads(
        read_log_lines(spark, data_dir), incremental.update_status_report
    )


STATUS_REPORT_INCREMENTAL_SQL = f"""{COMMON_CTES}, runs(run, up_to) AS (VALUES {_RUN_VALUES_SQL})
SELECT run, code, count(*) AS count, {STATUS_LABEL_OR_DEFAULT} AS description,
    {rounded_ratio_sql("count(*)", "sum(count(*)) OVER (PARTITION BY run)")} AS frequence
FROM requests JOIN runs ON shipped_on <= up_to GROUP BY run, code"""


def expire_landed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load timestamped requests, apply retention, and return daily detail and summary totals."""
    target = new_shared_path(spark, "landed")
    detail = landing.land_requests(
        filter_timestamped_requests(read_log_requests(spark, data_dir)), target
    )
    retention.expire_dates(detail, RETENTION_CUTOFF)
    return retention.get_daily_totals(detail)


EXPIRE_LANDED_LOGS_SQL = f"""{COMMON_CTES}
SELECT log_date, code, if(log_date < DATE '{RETENTION_CUTOFF}', 'summary', 'detail') AS tier,
    count(*) AS requests, {TOTAL_BYTES} AS bytes
FROM timed GROUP BY ALL"""


def load_dashboard_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log files incrementally into a star schema and return totals per page."""
    return _run_incremental_loads(read_log_lines(spark, data_dir), mart.load_mart)


LOAD_DASHBOARD_MART_SQL = f"""{COMMON_CTES}, runs(run, up_to) AS (VALUES {_RUN_VALUES_SQL})
SELECT path, row_number() OVER (ORDER BY min(run), path) AS page_key, route, min(run) AS first_run,
    count(*) AS requests, count(DISTINCT ip) AS clients, {TOTAL_BYTES} AS bytes
FROM routed ASOF JOIN runs ON shipped_on <= up_to GROUP BY path, route"""


def set_aside_robot_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the early bot verdicts, then all verdicts, and count the requests each run moved."""
    target = new_shared_path(spark, "robots")
    verdicts_df = read_table(spark, data_dir, "ip_verdicts")
    robots.initialize_main_table(read_log_requests(spark, data_dir), target)
    first_run_df, second_run_df = (
        robots.apply_bot_verdicts(
            verdicts_df.where(col("reviewed_on") < lit(cutoff)), target
        )
        for cutoff in VERDICT_CUTOFFS
    )
    return first_run_df.select(lit(1).alias("run"), "*").union(
        second_run_df.select(lit(2), "*")
    )


SET_ASIDE_ROBOT_TRAFFIC_SQL = f"""{COMMON_CTES},
rulings AS (
    SELECT ip, last(is_bot ORDER BY reviewed_on, verdict_id) AS final,
        last(is_bot ORDER BY reviewed_on, verdict_id)
            FILTER (reviewed_on < DATE '{VERDICT_CUTOFFS[0]}') AS early
    FROM ip_verdicts WHERE is_bot IS NOT NULL GROUP BY ip)
SELECT run, log_date, count(*) FILTER (NOT aside) AS kept, count(*) FILTER (aside) AS set_aside,
    count(*) FILTER (aside AND NOT was) AS moved_out,
    count(*) FILTER (was AND NOT aside) AS moved_back
FROM (
    SELECT run, log_date, if(run = 1, early, final) IS TRUE AS aside,
        run = 2 AND early IS TRUE AS was
    FROM requests LEFT JOIN rulings USING (ip), (VALUES (1), (2)) AS runs(run))
GROUP BY run, log_date"""


def compact_feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed batch by batch, compact the closed days, and read the archive back."""
    replay = Replay(read_feed_lines(spark, data_dir))
    replay.play(start_archive, replay.as_recorded())
    compaction.compact_archive(spark, replay.target, FIRST_OPEN_DAY)
    return replay.store(FEED_ARCHIVE).read()


COMPACT_FEED_ARCHIVE_SQL = f"""
WITH archive AS (
    SELECT msg_id, batch_no, make_timestamp(epoch_us(received_at)) AS received_at, server, value,
        make_timestamp(epoch_us(received_at))::DATE AS received_on
    FROM log_feed)
SELECT *, 1::BIGINT AS deliveries FROM archive WHERE received_on >= DATE '{FIRST_OPEN_DAY}'
UNION ALL
SELECT *, count(*) OVER message FROM archive WHERE received_on < DATE '{FIRST_OPEN_DAY}'
WINDOW message AS (PARTITION BY received_on, msg_id, value)
QUALIFY row_number() OVER (message ORDER BY received_at, batch_no, server NULLS FIRST) = 1"""


def export_masked_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a copy of the log files with PII masked and return the exported lines."""
    return masking.export_masked_logs(
        read_log_lines(spark, data_dir), new_shared_path(spark, "export")
    ).lines


EXPORT_MASKED_LOGS_SQL = rf"""{COMMON_CTES}
SELECT line_id, log_file, concat_ws(' ',
    if(regexp_full_match(ip, '\d{{1,3}}(\.\d{{1,3}}){{3}}')
            AND list_max([TRY_CAST(part AS INT) FOR part IN string_split(ip, '.')]) <= 255,
        regexp_replace(ip, '\d+$', '0'), '0.0.0.0'),
    '- -', if(sec IS NULL, '[-]', "timestamp"), '"' || method, if(route = '', '-', route),
    protocol || '"', digits, regexp_extract(value, '[^ ]+$')) AS value
FROM routed"""


def error_windows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's store after a backfill from the log files replaces its stale windows."""
    return backfill_error_windows(
        read_log_lines(spark, data_dir), _create_stale_target(spark, data_dir)
    )


ERROR_WINDOWS_BACKFILL_SQL = f"""{COMMON_CTES}
SELECT start_time, end_time, code, coalesce(error_counts.count, stored_errors.count) AS count
FROM error_counts FULL JOIN stored_errors USING (start_time, end_time, code)"""


def upsert_error_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's store after upserting the complete counts from the recorded feed."""
    return backfill_error_windows(
        read_feed_lines(spark, data_dir), _create_stale_target(spark, data_dir)
    )


UPSERT_ERROR_STORE_SQL = f"""{COMMON_CTES}
SELECT start_time, end_time, code, coalesce(feed_error_counts.count, stored_errors.count) AS count
FROM feed_error_counts FULL JOIN stored_errors USING (start_time, end_time, code)"""


def overwrite_error_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's store after overwriting it with counts recomputed from the log files."""
    store = open_store(spark, _create_stale_target(spark, data_dir), ERROR_WINDOWS)
    store.overwrite(
        count_per_window(parse_error_events(read_log_lines(spark, data_dir)))
    )
    return store.read()


OVERWRITE_ERROR_STORE_SQL = f"{COMMON_CTES} SELECT * EXCLUDE (win) FROM error_counts"


def reset_error_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's store after clearing it and reloading it from the recorded feed."""
    target = _create_stale_target(spark, data_dir)
    open_store(spark, target, ERROR_WINDOWS).reset()
    return backfill_error_windows(read_feed_lines(spark, data_dir), target)


RESET_ERROR_STORE_SQL = f"{COMMON_CTES} SELECT * EXCLUDE (win) FROM feed_error_counts"


def _create_stale_target(spark: SparkSession, data_dir: str) -> str:
    """Create a target whose error store is seeded with the results of earlier monitor runs."""
    target = new_shared_path(spark, "monitor")
    open_store(spark, target, ERROR_WINDOWS).overwrite(
        read_table(spark, data_dir, "stored_errors")
    )
    return target


def _run_incremental_loads(
    lines: DataFrame, job: Callable[[DataFrame, str, str, int], DataFrame]
) -> DataFrame:
    """Stage the lines in batches by ship date, run the job after each, and return its last result."""
    spark = lines.sparkSession
    root = new_shared_path(spark, "schedule")
    input_dir, target, checkpoint = (
        f"{root}/{name}" for name in ("inbox", "results", "checkpoint")
    )
    pending_df = lines
    for run, cutoff_date in enumerate(RUN_DATES, start=1):
        is_shipped = col("shipped_on") <= lit(cutoff_date)
        pending_df.where(is_shipped).write.options(**RAW_LINE_OPTIONS).parquet(
            input_dir, mode="append"
        )
        pending_df = pending_df.where(~is_shipped)
        result_df = job(
            spark.readStream.schema(lines.schema).parquet(input_dir),
            target,
            checkpoint,
            run,
        )
    return result_df

"""Analyse web-server access logs on Spark."""

import argparse
import datetime
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logwake.analyses.clients import TOP_CLIENTS
from logwake.analyses.windows import WINDOW_SECONDS
from logwake.functions.measures import ERROR_CODES
from logwake.jobs import (
    audience,
    backfill,
    compaction,
    incremental,
    landing,
    live,
    mart,
    masking,
    quarantine,
    reports,
    retention,
    robots,
)
from logwake.operators.parsing import parse_requests
from logwake.plans.catalog import all_plans
from logwake.session import build_session
from logwake.sinks import ParquetStore, VersionedStore
from logwake.sinks.console import DEFAULT_ROW_LIMIT, print_rows
from logwake.sources import pacing, tables, text
from logwake.storage import new_shared_path
from logwake.streaming import alerts, archive, monitor, newcomers, senders, visitors
from logwake.streaming import reports as live_reports
from logwake.streaming.writers import await_query

_SOURCE_HELP = "log files: a file, folder or glob"
_FEED_HELP = "a folder to watch for log files, or tcp://host:port"
_DELIVERIES_HELP = "a folder to watch for Parquet files in the layout of log_feed"
_TARGET_HELP = "a folder, or mongodb://host:port/database"

# Errors that come from a mistyped argument and need no stack trace.
_PATH_ERROR_CLASSES = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")


class StreamingJob(NamedTuple):
    """A streaming job's entry point and its options beyond source, target and checkpoint."""

    start: Callable[..., StreamingQuery]
    takes_lateness: bool = False
    lateness_seconds: int | None = None
    needs_history: bool = False
    needs_deliveries: bool = False


STREAMING_JOBS = {
    "status-report": StreamingJob(live_reports.start_status_report),
    "combined-status": StreamingJob(
        live_reports.start_combined_status, needs_history=True
    ),
    "top-ips": StreamingJob(live_reports.start_top_ips, takes_lateness=True),
    "error-rate": StreamingJob(
        live_reports.start_sliding_error_rate, takes_lateness=True
    ),
    "update-log": StreamingJob(
        monitor.start_update_log, True, monitor.LATENESS_SECONDS
    ),
    "closed-windows": StreamingJob(
        monitor.start_closed_windows, True, monitor.LATENESS_SECONDS
    ),
    "replay-guard": StreamingJob(
        monitor.start_replay_guard, True, needs_deliveries=True
    ),
    "spike-alerts": StreamingJob(alerts.start_spike_alerts, takes_lateness=True),
    "sessions": StreamingJob(visitors.start_sessions, takes_lateness=True),
    "failed-payments": StreamingJob(
        visitors.start_failed_payments, takes_lateness=True
    ),
    "new-clients": StreamingJob(newcomers.start_new_clients, needs_history=True),
    "client-estimates": StreamingJob(
        visitors.start_client_estimates, takes_lateness=True
    ),
    "heartbeats": StreamingJob(senders.start_heartbeats, needs_deliveries=True),
    "archive": StreamingJob(archive.start_archive, needs_deliveries=True),
}

# Tables that are updated in place. External tools should read them from an export.
VERSIONED_TABLES = {
    table.name: table
    for table in (
        monitor.ERROR_WINDOWS,
        live_reports.LIVE_TOP_IPS,
        live_reports.ERROR_RATES,
        alerts.ALERT_WINDOWS,
        alerts.ALERTS,
        visitors.SESSION_SLOTS,
        visitors.FAILED_PAYMENTS,
        visitors.CLIENT_ESTIMATES,
        newcomers.NEW_CLIENTS,
        archive.FEED_ARCHIVE,
        audience.CLIENT_SKETCHES,
        mart.CLIENTS,
        mart.PAGES,
        mart.FACTS,
        robots.MAIN,
        robots.SIDE,
        retention.get_summary_table(landing.REQUESTS),
        retention.get_summary_table(incremental.LOADED_REQUESTS),
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command in its own Spark session."""
    arguments = build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, plan in all_plans().items():
            print(f"{name:<28}{plan.purpose}")
        return
    with build_session(f"logwake {arguments.command}") as spark:
        spark.sparkContext.setLogLevel("WARN")
        try:
            arguments.action(spark, arguments)
        except AnalysisException as error:
            if error.getCondition() not in _PATH_ERROR_CLASSES:
                raise
            raise SystemExit(error.getMessage()) from error


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Subcommands set ``action`` to a ``(spark, arguments)`` handler."""
    parser = ArgumentParser(prog="logwake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str,
        action: Callable[[SparkSession, Namespace], None],
        **positional_help: str,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(action=action)
        for argument, help_text in positional_help.items():
            subparser.add_argument(argument, help=help_text)
        return subparser

    status_parser = add_command(
        "status-report", _cmd_status_report, source=_SOURCE_HELP, target=_TARGET_HELP
    )
    status_parser.add_argument("--labels", help="Parquet table of code and description")
    for name, action in (("top-ips", _cmd_top_ips), ("reports", _cmd_reports)):
        ranking_parser = add_command(
            name, action, source=_SOURCE_HELP, target=_TARGET_HELP
        )
        ranking_parser.add_argument(
            "-k", type=int, default=TOP_CLIENTS, help="addresses to list"
        )

    monitor_parser = add_command(
        "monitor", _cmd_monitor, source=_FEED_HELP, target=_TARGET_HELP
    )
    _add_stream_options(monitor_parser)
    _add_lateness_option(monitor_parser, monitor.LATENESS_SECONDS)
    monitor_parser.add_argument(
        "--codes", type=int, nargs="+", default=ERROR_CODES, help="codes to count"
    )
    monitor_parser.add_argument(
        "--keep-store", action="store_true", help="keep it on a fresh start too"
    )
    backfill_parser = add_command(
        "backfill", _cmd_backfill, source=_SOURCE_HELP, target=_TARGET_HELP
    )
    for windowed_parser in (monitor_parser, backfill_parser):
        windowed_parser.add_argument(
            "--window-seconds",
            type=int,
            default=WINDOW_SECONDS,
            help="length of a window",
        )

    _add_streaming_job_parsers(add_command("watch", _cmd_watch))

    add_command("land", _cmd_land, source=_SOURCE_HELP, target="a folder")
    incremental_commands = {
        "land-new": _cmd_land_incremental,
        "update-status": _cmd_update_status,
        "load-mart": _cmd_load_mart,
    }
    for name, action in incremental_commands.items():
        incremental_parser = add_command(
            name, action, source="a folder of log files", target="a folder"
        )
        incremental_parser.add_argument(
            "--checkpoint", required=True, help="the record of handled files"
        )
        incremental_parser.add_argument(
            "--run", type=int, required=True, help="the number of this run"
        )
    expire_parser = add_command("expire", _cmd_expire, target="the target of land")
    expire_parser.add_argument(
        "--before",
        type=datetime.date.fromisoformat,
        required=True,
        help="the first date to keep",
    )
    expire_parser.add_argument(
        "--incremental", action="store_true", help="the table is from land-new"
    )
    add_command("quarantine", _cmd_quarantine, source=_SOURCE_HELP, target=_TARGET_HELP)
    add_command("audience", _cmd_audience, source=_SOURCE_HELP, target=_TARGET_HELP)
    add_command("mask", _cmd_mask, source=_SOURCE_HELP, target="a folder")
    compact_parser = add_command(
        "compact", _compact, target="the target of watch archive"
    )
    compact_parser.add_argument(
        "--before",
        type=datetime.date.fromisoformat,
        required=True,
        help="the first open day",
    )
    bots_parser = add_command(
        "set-aside", _cmd_separate_bots, verdicts="a Parquet table", target="a folder"
    )
    bots_parser.add_argument(
        "--start-from", help=f"first fill the main table afresh from {_SOURCE_HELP}"
    )

    export_parser = add_command("export", _cmd_export, target="a folder")
    superseded_parser = add_command(
        "superseded", _cmd_list_superseded, target="a folder"
    )
    for table_parser in (export_parser, superseded_parser):
        table_parser.add_argument(
            "table", choices=VERSIONED_TABLES, metavar="table", help="%(choices)s"
        )
    export_parser.add_argument("output", help="a new Parquet folder")

    import_parser = add_command(
        "import",
        _cmd_import,
        source=_SOURCE_HELP,
        data_dir="a folder without an access_log yet",
    )
    import_parser.add_argument(
        "--server-pattern",
        default=text.SERVER_PATTERN,
        help="finds the server in a file's path",
    )
    record_parser = add_command(
        "record-feed", _cmd_record_feed, data_dir="a folder without a log_feed yet"
    )
    record_parser.add_argument(
        "--batch-seconds",
        type=int,
        default=pacing.BATCH_SECONDS,
        help="length of a micro-batch",
    )
    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument(
        "name", choices=all_plans(), metavar="name", help="as shown by list"
    )
    query_parser.add_argument("data_dir", help="a folder of Parquet tables")
    query_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    query_parser.add_argument(
        "--rows", type=int, default=DEFAULT_ROW_LIMIT, help="rows to print otherwise"
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _add_streaming_job_parsers(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in STREAMING_JOBS.items():
        help_text = job.start.__doc__.splitlines()[0].replace("`", "")
        job_parser = subparsers.add_parser(
            name, help=help_text, formatter_class=parser.formatter_class
        )
        job_parser.add_argument(
            "source", help=_DELIVERIES_HELP if job.needs_deliveries else _FEED_HELP
        )
        job_parser.add_argument("target", help=_TARGET_HELP)
        if job.needs_history:
            job_parser.add_argument("--history", required=True, help=_SOURCE_HELP)
        _add_stream_options(job_parser)
        if job.takes_lateness:
            _add_lateness_option(job_parser, job.lateness_seconds)


def _add_lateness_option(parser: ArgumentParser, default: int | None) -> None:
    def seconds(value: str) -> int | None:
        return None if value.lower() == "none" else int(value)

    help_text = "drop events later than this and forget their state; with none, all events count"
    parser.add_argument(
        "--lateness-seconds", type=seconds, default=default, help=help_text
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", help="folder to resume from; without it, start afresh"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one micro-batch"
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop when no input is left"
    )


def _cmd_status_report(spark: SparkSession, arguments: Namespace) -> None:
    """Count requests per HTTP status and overwrite the stored report."""
    labels = spark.read.parquet(arguments.labels) if arguments.labels else None
    reports.run_status_report(spark, arguments.source, arguments.target, labels)


def _cmd_top_ips(spark: SparkSession, arguments: Namespace) -> None:
    """Find the top IP addresses by request count and overwrite the stored list."""
    reports.run_top_ips(spark, arguments.source, arguments.target, arguments.k)


def _cmd_reports(spark: SparkSession, arguments: Namespace) -> None:
    """Write the status and top-IP reports from a single scan of the logs."""
    reports.run_reports(spark, arguments.source, arguments.target, arguments.k)


def _cmd_monitor(spark: SparkSession, arguments: Namespace) -> None:
    """Count errors per window on a live feed and upsert the counts until stopped."""
    live.run_error_monitor(
        spark,
        arguments.source,
        arguments.target,
        arguments.checkpoint,
        window_seconds=arguments.window_seconds,
        lateness_seconds=arguments.lateness_seconds,
        codes=arguments.codes,
        keep_store=arguments.keep_store,
        files_per_batch=arguments.files_per_batch,
        drain=arguments.drain,
    )


def _cmd_watch(spark: SparkSession, arguments: Namespace) -> None:
    """Run the selected streaming job on a live feed until stopped."""
    job, options = STREAMING_JOBS[arguments.job], {}
    if job.takes_lateness:
        options["lateness_seconds"] = arguments.lateness_seconds
    if job.needs_history:
        options["history"] = _read_requests(spark, arguments.history)
    read_stream = (
        tables.stream_deliveries if job.needs_deliveries else text.stream_lines
    )
    lines = read_stream(spark, arguments.source, arguments.files_per_batch)
    checkpoint = arguments.checkpoint or new_shared_path(spark, "stream")
    await_query(
        job.start(lines, arguments.target, checkpoint, **options), arguments.drain
    )


def _cmd_backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Recompute error windows from log files and upsert them into the monitor's store."""
    lines = text.read_lines(spark, arguments.source)
    backfill.backfill_error_windows(lines, arguments.target, arguments.window_seconds)


def _cmd_land(spark: SparkSession, arguments: Namespace) -> None:
    """Parse log files and overwrite the typed, date-partitioned requests table."""
    landing.land_logs(spark, arguments.source, arguments.target)


def _cmd_land_incremental(spark: SparkSession, arguments: Namespace) -> None:
    """Incrementally load new log files into a typed table."""
    lines = text.stream_files(spark, arguments.source)
    incremental.land_new_files(
        lines, arguments.target, arguments.checkpoint, arguments.run
    )


def _cmd_update_status(spark: SparkSession, arguments: Namespace) -> None:
    """Incrementally update the status report from new log files."""
    lines = text.stream_files(spark, arguments.source)
    incremental.update_status_report(
        lines, arguments.target, arguments.checkpoint, arguments.run
    )


def _cmd_load_mart(spark: SparkSession, arguments: Namespace) -> None:
    """Incrementally load new log files into the fact table and the client and page dimensions."""
    lines = text.stream_files(spark, arguments.source)
    mart.load_mart(lines, arguments.target, arguments.checkpoint, arguments.run)


def _cmd_expire(spark: SparkSession, arguments: Namespace) -> None:
    """Roll up a landed table's expired dates into daily totals and drop their detail rows."""
    table = incremental.LOADED_REQUESTS if arguments.incremental else landing.REQUESTS
    detail_store = ParquetStore(spark, arguments.target, table)
    for date in retention.expire_dates(detail_store, arguments.before):
        print(f"Dropped {date}; its folder can be reclaimed.")


def _cmd_mask(spark: SparkSession, arguments: Namespace) -> None:
    """Export log files with IP addresses, accounts, IDs and query strings masked."""
    masking.export_masked_logs(
        text.read_log_files(spark, arguments.source), arguments.target
    )


def _compact(spark: SparkSession, arguments: Namespace) -> None:
    """Deduplicate and compact the closed daily partitions of the feed archive."""
    for day in compaction.compact_archive(spark, arguments.target, arguments.before):
        print(f"Compacted {day}.")


def _cmd_separate_bots(spark: SparkSession, arguments: Namespace) -> None:
    """Move bot requests to a side table and restore requests from IPs no longer flagged."""
    if arguments.start_from:
        lines = text.read_log_files(spark, arguments.start_from)
        robots.initialize_main_table(parse_requests(lines), arguments.target)
    move_summary = robots.apply_bot_verdicts(
        spark.read.parquet(arguments.verdicts), arguments.target
    )
    print_rows("Requests by date", move_summary, [move_summary.log_date.desc()])


def _cmd_export(spark: SparkSession, arguments: Namespace) -> None:
    """Export the current snapshot of a versioned table as plain Parquet."""
    store = VersionedStore(spark, arguments.target, VERSIONED_TABLES[arguments.table])
    store.read().write.parquet(arguments.output)


def _cmd_list_superseded(spark: SparkSession, arguments: Namespace) -> None:
    """List a versioned table's directories that hold no current rows and can be deleted."""
    store = VersionedStore(spark, arguments.target, VERSIONED_TABLES[arguments.table])
    for path in store.superseded():
        print(path)


def _cmd_quarantine(spark: SparkSession, arguments: Namespace) -> None:
    """Quarantine lines that are malformed or lack a valid timestamp, with the rejection reason."""
    quarantine.quarantine_lines(
        text.read_log_files(spark, arguments.source), arguments.target
    )


def _cmd_audience(spark: SparkSession, arguments: Namespace) -> None:
    """Update the daily HLL sketches of client IPs from log files and print the latest estimates."""
    audience.add_client_sketches(
        _read_requests(spark, arguments.source), arguments.target
    )
    estimates = audience.estimate_audience(spark, arguments.target)
    print_rows("Estimated addresses", estimates, [estimates.log_date.desc()])


def _cmd_import(spark: SparkSession, arguments: Namespace) -> None:
    """Import log files into the access_log table that the named queries read."""
    lines = text.read_log_files(spark, arguments.source, arguments.server_pattern)
    lines.write.parquet(tables.table_path(arguments.data_dir, "access_log"))


def _cmd_record_feed(spark: SparkSession, arguments: Namespace) -> None:
    """Convert access_log into the log_feed table that the streaming queries replay."""
    lines = tables.read_table(spark, arguments.data_dir, "access_log")
    feed = pacing.simulate_realtime_feed(lines, arguments.batch_seconds)
    feed.write.parquet(tables.table_path(arguments.data_dir, "log_feed"))


def _cmd_query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a named query on a data directory."""
    result = all_plans()[arguments.name].run(spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def _read_requests(spark: SparkSession, source: str) -> DataFrame:
    return parse_requests(text.read_lines(spark, source))

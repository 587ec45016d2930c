"""End-to-end CLI tests, from argument parsing to stored output."""

import pytest

from logwake import cli
from logwake.jobs.incremental import LOADED_REQUESTS
from logwake.jobs.landing import REQUESTS
from logwake.jobs.retention import get_daily_totals
from logwake.plans.catalog import all_plans
from logwake.sinks import ParquetStore, open_store
from tests.logs import (
    BASE_TIME,
    at,
    list_data_files,
    line,
    collect_sorted_rows,
    write_log,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that resolves ``@``-prefixed arguments as paths under ``tmp_path``."""
    lines = [line(0), line(1, 404, "b"), line(86_400, 500, "b"), "junk"]
    write_log(tmp_path / "logs/web1-a.log", lines)

    def run_command(command):
        argv = [
            str(tmp_path / arg[1:]) if arg[0] == "@" else arg for arg in command.split()
        ]
        args = cli.build_parser().parse_args(argv)
        args.action(spark, args)

    return run_command


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("status-report @logs @out", "batch_http_codes", 3),
        ("top-ips @logs @out -k 1", "batch_top_ips", 1),
        ("reports @logs @out", "batch_top_ips", 2),
        (
            "monitor @logs @out --drain --codes 404 --window-seconds 5",
            "stream_errors",
            1,
        ),
        ("backfill @logs @out", "stream_errors", 2),
        (
            "watch status-report @logs @out --drain --checkpoint @record",
            "live_http_codes",
            3,
        ),
        ("watch sessions @logs @out --drain --files-per-batch 1", "session_slots", 3),
        (
            "watch combined-status @logs @out --drain --history @logs",
            "combined_http_codes",
            3,
        ),
        ("land @logs @out", "requests", 3),
        ("land-new @logs @out --checkpoint @record --run 1", "loaded_requests", 3),
        ("update-status @logs @out --checkpoint @record --run 1", "status_reports", 3),
        ("load-mart @logs @out --checkpoint @record --run 1", "mart_facts", 3),
        ("quarantine @logs @out", "quarantine", 1),
        ("audience @logs @out", "client_sketches", 2),
    ],
)
def test_command_writes_output_table(spark, run, tmp_path, command, table, rows):
    run(command)
    assert spark.read.parquet(str(tmp_path / "out" / table)).count() == rows


def test_expire_reports_dropped_partitions(spark, run, tmp_path, capsys):
    run("land @logs @out")
    run("expire @out --before 2025-10-28")
    assert "Dropped 2025-10-27" in capsys.readouterr().out
    assert ParquetStore(spark, str(tmp_path / "out"), REQUESTS).read().count() == 1


@pytest.mark.parametrize("reclaimed", [False, True])
def test_incremental_expire_counts_late_lines_exactly_once(
    spark, run, tmp_path, reclaimed
):
    for run_number in (1, 2, 3):
        run(f"land-new @logs @out --checkpoint @record --run {run_number}")
        run("expire @out --before 2025-10-28 --incremental")
        for file in list_data_files(
            tmp_path / "out/loaded_requests/log_date=2025-10-27"
        ):
            if reclaimed:
                file.unlink()
        write_log(tmp_path / "logs/web1-late.log", [line(2, 404)])
    totals_df = get_daily_totals(
        ParquetStore(spark, str(tmp_path / "out"), LOADED_REQUESTS)
    )
    assert collect_sorted_rows(totals_df.select("code", "tier", "requests")) == [
        (200, "summary", 1),
        (404, "summary", 2),
        (500, "detail", 1),
    ]


def test_feed_can_be_archived_compacted_and_exported(spark, run, tmp_path, capsys):
    write_tables(tmp_path, log_feed=[(1, 0, at(0), None, None)])
    run("watch archive @log_feed* @out --drain")
    run("compact @out --before 2026-01-01")
    run("export @out feed_archive @plain")
    assert spark.read.parquet(str(tmp_path / "plain")).count() == 1
    run("superseded @out feed_archive")
    assert capsys.readouterr().out.count("/received_on=2025-10-27") == 1


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        ("top-ips", "live_top_ips", 2),
        ("error-rate", "error_rates", 12),
        ("replay-guard", "stream_errors", 2),
        ("spike-alerts", "alert_windows", 2),
        ("sessions", "session_slots", 2),
        ("failed-payments", "failed_payments", 2),
        ("client-estimates", "client_estimates", 2),
        ("client-estimates --lateness-seconds 7200", "client_estimates", 1),
    ],
)
def test_day_late_event_is_counted_unless_lateness_limit_is_set(
    spark, run, tmp_path, job, table, rows
):
    for batch_id, second in enumerate((86_400, 0)):
        log_line = line(second, 500, url="/checkout/pay", method="POST")
        write_log(tmp_path / f"feed/{batch_id}/web1.log", [log_line])
        write_tables(
            tmp_path / f"feed/{batch_id}",
            log_feed=[(batch_id, 0, at(0), None, log_line)],
        )
        file_name = "log_feed.parquet" if job == "replay-guard" else "web1.log"
        run(f"watch {job} @feed/*/{file_name} @out --drain --checkpoint @record")
    store = open_store(spark, str(tmp_path / "out"), cli.VERSIONED_TABLES[table])
    assert store.read().count() == rows


def test_default_lateness_limit_can_be_disabled():
    argv = "monitor in out --lateness-seconds none".split()
    assert cli.build_parser().parse_args(argv).lateness_seconds is None


def test_logs_can_be_masked_and_bot_traffic_separated(run, tmp_path, capsys):
    run("mask @logs @out")
    assert "written: 3, withheld: 1" in capsys.readouterr().out
    write_tables(tmp_path, ip_verdicts=[(1, "b", True, BASE_TIME.date())])
    run("set-aside @ip_verdicts.parquet @out --start-from @logs")
    assert "|2025-10-27|1   |1        |1        |0" in capsys.readouterr().out


def test_named_queries_run_on_imported_files(spark, run, tmp_path):
    run("import @logs @data")
    run("query daily_availability @data --output @answer")
    result_df = spark.read.parquet(str(tmp_path / "answer"))
    counts_df = result_df.select("server", "requests", "failures")
    assert collect_sorted_rows(counts_df) == [("web1", 1, 1), ("web1", 2, 0)]


def test_queries_include_lines_appended_after_import(spark, run, tmp_path):
    run("import @logs @data")
    table_path = str(tmp_path / "data/access_log.parquet")
    spark.read.parquet(table_path).write.parquet(table_path, mode="append")
    assert collect_sorted_rows(
        all_plans()["total_requests"].run(spark, str(tmp_path / "data"))
    ) == [(6,)]


def test_imported_files_can_be_replayed_as_a_feed(spark, run, tmp_path):
    run("import @logs @data")
    run("record-feed @data")
    run("query stream_closed_windows @data --output @answer")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        (0, 10, "404", 1)
    ]


@pytest.mark.parametrize(
    "command",
    [
        "land-new @logs @out --run 1",
        "update-status @logs @out --run 1",
        "watch closed-windows @logs @out --drain",
    ],
)
def test_existing_target_rejects_different_checkpoint(run, command):
    run(f"{command} --checkpoint @record")
    with pytest.raises(ValueError, match="another checkpoint"):
        run(f"{command} --checkpoint @other")


def test_tcp_source_cannot_resume_from_checkpoint(run):
    run("monitor @logs @out --drain --checkpoint @record")
    with pytest.raises(ValueError, match="cannot be resumed"):
        run("monitor tcp://feed.example:9000 @out --checkpoint @record")


def test_reports_missing_required_history_argument(run, capsys):
    with pytest.raises(SystemExit):
        run("watch new-clients @logs @out")
    assert "required: --history" in capsys.readouterr().err


def test_list_prints_all_queries_without_spark_session(capsys):
    cli.main(["list"])
    assert [row.split()[0] for row in capsys.readouterr().out.splitlines()] == list(
        all_plans()
    )

"""Tests for batch jobs on real files: stored output, console output and idempotency."""

import datetime
import gzip

import pytest

from logwake.analyses import quality, status
from logwake.analyses.releases import count_errors_by_release
from logwake.jobs import audience, incremental, landing, reports, retention
from logwake.jobs.backfill import backfill_error_windows
from logwake.jobs.quarantine import quarantine_lines
from logwake.plans.inputs import read_log_requests
from logwake.session import temporary_settings
from logwake.sinks import ParquetStore
from logwake.sources import text
from logwake.sources.tables import read_table
from tests.logs import (
    BASE_TIME,
    list_data_files,
    make_df,
    line,
    make_lines_df,
    make_requests_df,
    collect_sorted_rows,
    write_log,
)

DAY = 86_400
FIRST, SECOND, THIRD = (
    BASE_TIME.date() + datetime.timedelta(days) for days in range(3)
)


@pytest.fixture
def source(tmp_path):
    write_log(
        tmp_path / "logs/web1.log",
        [line(0), line(0), "junk", line(DAY, 418, "b", size="-")],
    )
    compressed = gzip.compress(
        f"{line(5, 404, 'a').replace('Oct', 'Okt')}\r\n".encode()
    )
    (tmp_path / "logs/web2.log.gz").write_bytes(compressed)
    return str(tmp_path / "logs")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "results")


@pytest.fixture
def stop_after_next_write(monkeypatch):
    """Return a function that simulates a job crash right after the next partition write."""

    def inject_failure():
        original_write = ParquetStore.replace_partitions

        def write_then_fail(store, df):
            original_write(store, df)
            monkeypatch.undo()
            raise RuntimeError("stopped on purpose")

        monkeypatch.setattr(ParquetStore, "replace_partitions", write_then_fail)
        return pytest.raises(Exception, match="stopped on purpose")

    return inject_failure


def test_status_report_is_written_and_printed(spark, source, target, capsys):
    for _ in range(2):
        assert collect_sorted_rows(
            reports.run_status_report(spark, source, target)
        ) == [
            (200, 2, "Succès de la requête", 0.5),
            (404, 1, "Ressource non trouvée", 0.25),
            (418, 1, "Autre code", 0.25),
        ]
    stdout = capsys.readouterr().out
    assert "Requests analysed: 4" in stdout
    assert stdout.index("|200") < stdout.index("|404") < stdout.index("|418")
    assert spark.read.parquet(f"{target}/batch_http_codes").count() == 3


def test_nearly_equal_counts_get_distinct_shares(spark):
    counts = [(200, 874321), (301, 873596), (403, 874062), (404, 873765), (500, 873323)]
    report = status.build_report_from_counts(
        make_df(spark, counts, "code int, count bigint")
    )
    assert collect_sorted_rows(
        status.with_row_number(report).select("position", "description", "frequence")
    ) == [
        (1, "Succès de la requête", 0.2001),
        (2, "Accès refusé", 0.2001),
        (3, "Ressource non trouvée", 0.2),
        (4, "Redirection", 0.2),
        (5, "Erreur interne du serveur", 0.1999),
    ]


def test_counts_schema_is_non_nullable(spark):
    counts = status.as_non_nullable_counts(
        make_df(spark, [(200, 1)], "code int, count bigint")
    )
    assert [field.nullable for field in counts.schema] == [False, False]


def test_top_ips_breaks_ties_by_ascending_ip(spark, source, target):
    assert collect_sorted_rows(reports.run_top_ips(spark, source, target, k=2)) == [
        ("10.0.0.1", 2),
        ("a", 1),
    ]


def test_combined_reports_match_separate_jobs(spark, source, target):
    combined = [
        collect_sorted_rows(report)
        for report in reports.run_reports(spark, source, target)
    ]
    separate = [
        job(spark, source, target)
        for job in (reports.run_status_report, reports.run_top_ips)
    ]
    assert combined == [collect_sorted_rows(report) for report in separate]


def test_landing_partitions_by_date_and_overwrites_table(
    spark, source, target, tmp_path
):
    assert collect_sorted_rows(
        landing.summarize_landed_requests(landing.land_logs(spark, source, target))
    ) == [
        (None, 1, 1, 10, None, None),
        (FIRST, 2, 1, 20, 0, 0),
        (SECOND, 1, 1, 0, DAY, DAY),
    ]
    assert len({file.parent for file in list_data_files(target)}) == 3

    empty_df = landing.land_logs(
        spark, write_log(tmp_path / "junk.log", ["junk"]), target
    )
    assert empty_df.schema == landing.REQUESTS.schema and empty_df.isEmpty()


def test_files_land_exactly_once_after_failure(
    spark, tmp_path, target, stop_after_next_write
):
    def run_job(run_number):
        lines = text.stream_files(spark, str(tmp_path / "in"))
        landed = incremental.land_new_files(
            lines, target, str(tmp_path / "record"), run_number
        )
        return collect_sorted_rows(landed.select("run", "log_file", "log_date"))

    write_log(tmp_path / "in/one.log", [line(0), line(0)])
    assert run_job(1) == [(1, "one.log", FIRST)] * 2
    first_run_files = list_data_files(target)

    write_log(tmp_path / "in/one.log", [line(0)] * 9)
    write_log(tmp_path / "in/two.log", [line(5), line(DAY)])
    with stop_after_next_write():
        run_job(2)
    expected = [(1, "one.log", FIRST)] * 2 + [
        (2, "two.log", FIRST),
        (2, "two.log", SECOND),
    ]
    assert run_job(2) == expected
    assert run_job(3) == expected
    assert first_run_files <= list_data_files(target)


def test_retry_after_failure_does_not_double_count(
    spark, tmp_path, target, stop_after_next_write
):
    def run_job(run_number):
        lines = text.stream_files(spark, str(tmp_path / "in"))
        report = incremental.update_status_report(
            lines, target, str(tmp_path / "record"), run_number
        )
        return collect_sorted_rows(report.select("run", "code", "count"))

    write_log(tmp_path / "in/one.log", [line(0), line(0, 404)])
    run_job(1)
    write_log(tmp_path / "in/two.log", [line(0)])
    with stop_after_next_write():
        run_job(2)
    run_job(2)
    assert run_job(3) == [
        (1, 200, 1),
        (1, 404, 1),
        (2, 200, 2),
        (2, 404, 1),
        (3, 200, 2),
        (3, 404, 1),
    ]


def test_expiry_preserves_totals_after_failure_and_reload(spark, target, monkeypatch):
    def land_requests():
        return landing.land_requests(
            make_requests_df(spark, [line(0), line(1), line(DAY)]), target
        )

    detail_store = land_requests()
    original_files = list_data_files(detail_store.path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ParquetStore, "expire_before", lambda *_: 1 / 0)
        retention.expire_dates(detail_store, SECOND)
    tiers = retention.get_daily_totals(detail_store).select("tier", "requests")
    assert collect_sorted_rows(tiers) == [("detail", 1), ("detail", 2)]

    assert retention.expire_dates(detail_store, SECOND) == [str(FIRST)]
    assert retention.expire_dates(detail_store, SECOND) == []
    assert list_data_files(detail_store.path) == original_files
    new_session_store = ParquetStore(spark.newSession(), target, landing.REQUESTS)
    assert collect_sorted_rows(new_session_store.read().select("log_date")) == [
        (SECOND,)
    ]

    expected = [(FIRST, 200, "summary", 2, 20), (SECOND, 200, "detail", 1, 10)]
    assert collect_sorted_rows(retention.get_daily_totals(land_requests())) == expected
    retention.expire_dates(detail_store, SECOND)
    assert collect_sorted_rows(retention.get_daily_totals(detail_store)) == expected


def test_expiry_ignores_earlier_cutoff_and_retains_null_dates(spark, target):
    lines = [line(0), line(DAY), line(0).replace("Oct", "Okt")]
    detail_store = landing.land_requests(make_requests_df(spark, lines), target)
    for cutoff in (SECOND, THIRD, FIRST):
        retention.expire_dates(detail_store, cutoff)
    tiers = retention.get_daily_totals(detail_store).select(
        "log_date", "tier", "requests"
    )
    assert collect_sorted_rows(tiers) == [
        (None, "detail", 1),
        (FIRST, "summary", 1),
        (SECOND, "summary", 1),
    ]


def test_expiry_raises_without_landed_requests(spark, target):
    with pytest.raises(ValueError, match="No requests"):
        retention.expire_dates(ParquetStore(spark, target, landing.REQUESTS), SECOND)


@pytest.mark.parametrize("source", ["logs", "logs/", "logs/*/access.log"])
def test_same_named_files_in_different_directories_are_distinct(
    spark, tmp_path, source
):
    for server in ("web1", "web 2+é%"):
        write_log(tmp_path / "logs" / server / "access.log", [line(0)])
    lines = text.read_log_files(spark, f"{tmp_path}/{source}")
    assert collect_sorted_rows(lines.select("server")) == [("web 2+é%",), ("web1",)]
    audit = quality.audit_log_files(lines).select("log_file", "repeats")
    assert collect_sorted_rows(audit) == [
        ("web 2+é%/access.log", 0),
        ("web1/access.log", 0),
    ]


def test_backfill_overwrites_counts_even_with_lower_values(spark, target):
    backfill_error_windows(
        make_lines_df(spark, [line(0, 404)] * 3 + [line(10, 500)]), target
    )
    stored = backfill_error_windows(
        make_lines_df(spark, [line(9, 404), line(9, 403)]), target
    )
    assert collect_sorted_rows(stored) == [(0, 10, "404", 1), (10, 20, "500", 1)]


def test_quarantine_accounts_for_every_line(spark, source, target):
    result = quarantine_lines(text.read_log_files(spark, source), target)
    assert (result.accepted, result.rejected) == (3, 2)
    assert collect_sorted_rows(result.quarantined.select("log_file", "reason")) == [
        ("web1.log", "unreadable"),
        ("web2.log.gz", "bad_time"),
    ]


def test_line_ids_increase_monotonically_across_file_splits(spark, tmp_path):
    path = write_log(tmp_path / "web07-a.log", [f"{i:06d}" for i in range(3000)])
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        rows = collect_sorted_rows(
            text.read_log_files(spark, path).select("line_id", "server", "value")
        )
    actual = [(server, int(value)) for _, server, value in rows]
    assert actual == [("web07", i) for i in range(3000)]


def test_sketches_handle_late_and_duplicate_lines(spark, target):
    first_batch = [line(0, ip="a"), line(7 * DAY, ip="c")]
    late_batch = [line(1, ip="a"), line(2, ip="b")]
    for lines in (first_batch, late_batch, late_batch):
        audience.add_client_sketches(make_requests_df(spark, lines), target)
    estimates = collect_sorted_rows(audience.estimate_audience(spark, target))
    assert [row[1:] for row in estimates] == [(2, 2, 2), (1, 1, 3)]


def test_sketches_are_stored_for_ancient_dates(spark, target):
    for ip in "ab":
        ancient_date_line = line(0, ip=ip).replace("/2025:", "/0025:")
        audience.add_client_sketches(
            make_requests_df(spark, [ancient_date_line]), target
        )
    assert collect_sorted_rows(audience.estimate_audience(spark, target)) == [
        (FIRST.replace(year=25), 2, 2, 2)
    ]


def test_errors_by_release_match_with_and_without_broadcast(spark, awkward_dir):
    requests = read_log_requests(spark, awkward_dir)
    releases = read_table(spark, awkward_dir, "releases")
    shuffled = count_errors_by_release(requests, releases, max_broadcast=0)
    assert collect_sorted_rows(shuffled) == collect_sorted_rows(
        count_errors_by_release(requests, releases)
    )

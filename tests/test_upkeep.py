"""Tests for table maintenance jobs: preserving unaffected data and recovering from failures.

All traffic and accounts are synthetic.
"""

import contextlib
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from logwake.analyses.status import build_status_report
from logwake.jobs import compaction, mart, masking, robots
from logwake.operators.parsing import parse_requests
from logwake.plans.inputs import read_log_lines
from logwake.session import temporary_settings
from logwake.sinks import VersionedStore
from logwake.sources import text
from logwake.sources.tables import SCHEMAS
from logwake.streaming.archive import FEED_ARCHIVE
from tests.logs import (
    at,
    list_data_files,
    make_df,
    line,
    make_requests_df,
    collect_sorted_rows,
    write_log,
)

DAY = 86_400
FIRST, SECOND, THIRD = (at(days * DAY).date() for days in range(3))


@pytest.fixture
def stopped_after(monkeypatch):
    """Return a context manager that allows a given number of commits and fails the next one."""

    @contextlib.contextmanager
    def fail_after(max_commits):
        original_publish = VersionedStore._publish
        remaining_commits = [None] * max_commits

        def publish_or_fail(*args, **kwargs):
            if not remaining_commits:
                raise RuntimeError("stopped on purpose")
            remaining_commits.pop()
            original_publish(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(VersionedStore, "_publish", publish_or_fail)
            yield

    return fail_after


@pytest.fixture
def archive(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path), FEED_ARCHIVE)
    for batch_id in range(2):
        rows = [(1, batch_id, at(9 - batch_id), f"web{batch_id}", None, FIRST, 1)]
        rows += [
            (2, batch_id, at(5), None, None, FIRST, 1),
            (1, 7, at(DAY), None, None, SECOND, 1),
        ]
        store.append(make_df(spark, rows, FEED_ARCHIVE.columns), batch_id)
    return store


def test_compaction_deduplicates_only_closed_days_and_is_idempotent(
    spark, archive, tmp_path, stopped_after
):
    rows_before = collect_sorted_rows(archive.read())
    open_day_files = archive.read_partitions([str(SECOND)]).inputFiles()
    with stopped_after(0):
        compaction.compact_archive(spark, str(tmp_path), SECOND)
    assert collect_sorted_rows(archive.read()) == rows_before

    assert compaction.compact_archive(spark, str(tmp_path), SECOND) == [str(FIRST)]
    assert collect_sorted_rows(archive.read().drop("value", "received_on")) == [
        (1, 1, 8, "web1", 2),
        *[(1, 7, DAY, None, 1)] * 2,
        (2, 0, 5, None, 2),
    ]
    assert len(set(archive.read().inputFiles()) ^ set(open_day_files)) == 1
    files_before_rerun = list_data_files(tmp_path)
    assert compaction.compact_archive(spark, str(tmp_path), SECOND) == []
    assert list_data_files(tmp_path) == files_before_rerun


def test_compaction_aborts_on_delivery_count_mismatch(
    spark, archive, tmp_path, monkeypatch
):
    rows_before = collect_sorted_rows(archive.read())
    original_write = VersionedStore._write
    monkeypatch.setattr(
        VersionedStore,
        "_write",
        lambda store, df, level: original_write(store, df.limit(1), level),
    )
    with pytest.raises(ValueError, match="would change the deliveries"):
        compaction.compact_archive(spark, str(tmp_path), SECOND)
    assert collect_sorted_rows(archive.read()) == rows_before


@pytest.mark.parametrize("changes", [1, 2, 3])
def test_bot_verdict_retry_does_not_lose_or_duplicate_requests(
    spark, tmp_path, stopped_after, changes
):
    def apply_verdicts(*verdicts):
        return collect_sorted_rows(
            robots.apply_bot_verdicts(
                make_df(spark, verdicts, SCHEMAS["ip_verdicts"]), target
            )
        )

    target = str(tmp_path)
    invalid_timestamp_line = line(ip="a").replace("Oct", "Okt")
    log_lines = [
        line(0, ip="a"),
        line(0, ip="b"),
        invalid_timestamp_line,
        line(DAY, ip="b"),
        line(2 * DAY, ip="c"),
    ]
    robots.initialize_main_table(make_requests_df(spark, log_lines), target)
    main_store, bot_store = (
        VersionedStore(spark, target, table) for table in (robots.MAIN, robots.SIDE)
    )
    all_rows = collect_sorted_rows(main_store.read())
    unaffected_files = main_store.read_partitions([str(THIRD)]).inputFiles()

    initial_verdict = (1, "a", True, FIRST)
    assert apply_verdicts(initial_verdict)[:2] == [
        (None, 0, 1, 1, 0),
        (FIRST, 1, 1, 1, 0),
    ]
    all_verdicts = [
        initial_verdict,
        (2, "a", False, FIRST),
        (3, "b", True, FIRST),
        (4, "b", None, SECOND),
    ]
    with stopped_after(changes):
        apply_verdicts(*all_verdicts)
    apply_verdicts(*all_verdicts)
    assert collect_sorted_rows(bot_store.read().select("line_id")) == [(1,), (3,)]
    assert collect_sorted_rows(main_store.read().union(bot_store.read())) == all_rows
    assert main_store.read_partitions([str(THIRD)]).inputFiles() == unaffected_files

    files_before_rerun = list_data_files(target)
    assert {row[3:] for row in apply_verdicts(*all_verdicts)} == {(0, 0)}
    assert list_data_files(target) == files_before_rerun


def test_mart_surrogate_keys_are_stable_across_loads_and_failures(
    spark, tmp_path, stopped_after
):
    source, target, checkpoint = (
        str(tmp_path / name) for name in ("in", "mart", "record")
    )

    def run_load(load_id):
        return collect_sorted_rows(
            mart.load_mart(
                text.stream_files(spark, source), target, checkpoint, load_id
            )
        )

    write_log(
        tmp_path / "in/one.log", [line(url="/m/7?x"), line(url="/m/7", ip="b"), "junk"]
    )
    assert run_load(1) == [("/m/7", 1, "/m/:id", 1, 2, 2, 20)]
    write_log(tmp_path / "in/two.log", [line(url="/m/7"), line(url="?q", size="-")])
    with stopped_after(2):
        run_load(2)
    assert (
        run_load(2)
        == run_load(3)
        == [("", 2, "", 2, 1, 1, 0), ("/m/7", 1, "/m/:id", 1, 3, 2, 30)]
    )

    facts_df = VersionedStore(spark, target, mart.FACTS).read()
    with pytest.raises(ValueError, match="client_key 9 is not in mart_clients"):
        mart.validate_dimension_keys(facts_df.withColumn("client_key", lit(9)), target)


def test_masking_redacts_pii_and_preserves_other_fields(spark):
    log_lines = [
        line(ip="010.2.3.44", user="ann", url="/u/17/x1?mail=a", code=0, size="9" * 20),
        line(ip="1.2.3.256", url="?q"),
        line(ip="::1") + line(ip="9.9.9.9", user="bob"),
        None,
    ]
    rows = [(line_id, "a.log", value) for line_id, value in enumerate(log_lines)]
    lines_df = make_df(spark, rows, "line_id bigint, log_file string, value string")
    masked_df = masking.mask_lines(lines_df)
    assert [row[2] for row in collect_sorted_rows(masked_df)] == [
        line(ip="010.2.3.0", url="/u/:id/x1", code=0, size="9" * 20),
        line(ip="0.0.0.0", url="-"),
        '0.0.0.0 - - [-] "GET / HTTP/1.1" 200 10',
    ]
    assert collect_sorted_rows(masking.mask_lines(masked_df)) == collect_sorted_rows(
        masked_df
    )


def test_masked_export_preserves_order_and_report_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    lines_df = read_log_lines(spark, awkward_dir)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export = masking.export_masked_logs(lines_df, str(tmp_path))
    part_files = sorted(Path(export.path).glob("*/part-*"))
    written_lines = [
        value
        for part_file in part_files
        for value in part_file.read_text("utf-8").split("\n")[:-1]
    ]
    assert written_lines == [
        row[2]
        for row in collect_sorted_rows(
            export.lines.select("log_file", "line_id", "value")
        )
    ]
    assert (export.written, export.withheld) == (
        len(written_lines),
        lines_df.count() - len(written_lines),
    )

    exported_requests_df = parse_requests(text.read_lines(spark, export.path))
    assert collect_sorted_rows(
        build_status_report(exported_requests_df)
    ) == collect_sorted_rows(build_status_report(parse_requests(lines_df)))
    assert masking.export_masked_logs(lines_df, str(tmp_path)).path == export.path
    assert sorted(tmp_path.glob("*/*/part-*")) == part_files

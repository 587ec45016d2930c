"""Tests for table stores and the shared directory for intermediate results."""

import json
import uuid
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from logwake import storage
from logwake.sinks import (
    MongoStore,
    ParquetStore,
    Store,
    Table,
    VersionedStore,
    open_store,
)
from logwake.sinks.console import print_rows
from tests.logs import at, list_data_files, make_df, collect_sorted_rows

DAY = 86_400
READINGS = Table(
    "readings",
    "time timestamp, name string, value bigint",
    key=("time", "name"),
    time_column="time",
    versioned=True,
)
PLAIN_READINGS = Table("plain_readings", READINGS.columns)


def make_readings_df(spark, *rows):
    return make_df(
        spark, [(at(second), *rest) for second, *rest in rows], READINGS.columns
    )


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = VersionedStore(spark, str(tmp_path), READINGS)
    seeded_store.overwrite(
        make_readings_df(spark, (0, "a", 9), (0, None, 9), (10, "a", 9), (DAY, "a", 9))
    )
    return seeded_store


@pytest.mark.parametrize("table", [READINGS, PLAIN_READINGS])
def test_new_store_is_empty_with_table_schema(spark, tmp_path, table):
    stored_df = open_store(spark, str(tmp_path), table).read()
    assert stored_df.dtypes == [
        ("time", "timestamp"),
        ("name", "string"),
        ("value", "bigint"),
    ]
    assert collect_sorted_rows(stored_df) == []


@pytest.mark.parametrize("table", [READINGS, PLAIN_READINGS])
def test_overwrite_and_reset_affect_only_target_table(spark, tmp_path, table):
    store = open_store(spark, str(tmp_path), table)
    store.overwrite(make_readings_df(spark, (0, "a", 9), (DAY, "a", 9)))
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    store.overwrite(
        make_readings_df(spark, (5, "b", 1)).select("value", "name", "time")
    )
    assert collect_sorted_rows(store.read()) == [(5, "b", 1)]
    store.reset()
    assert collect_sorted_rows(store.read()) == []
    assert unrelated_file.read_text() == "keep me"


def test_upsert_replaces_by_key_and_is_idempotent(spark, store):
    for _ in range(2):
        assert store.upsert(
            make_readings_df(spark, (0, "a", 1), (0, None, 2), (0, "b", 3))
        )
        assert collect_sorted_rows(store.read()) == [
            (0, None, 2),
            (0, "a", 1),
            (0, "b", 3),
            (10, "a", 9),
            (DAY, "a", 9),
        ]


def test_upsert_writes_only_changed_rows(spark, store):
    store.overwrite(
        make_readings_df(spark, *((0, str(name), 9) for name in range(5000)))
    )
    files_before = list_data_files(store.path)
    assert not store.upsert(make_readings_df(spark))
    assert list_data_files(store.path) == files_before

    store.upsert(make_readings_df(spark, (0, "7", 1)))
    files_after = list_data_files(store.path)
    assert files_before < files_after
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before) == 1
    )
    assert collect_sorted_rows(store.read().groupBy("value").count()) == [
        (1, 1),
        (9, 4999),
    ]


@pytest.mark.parametrize("step", ["entry_names", "write", "move"])
def test_failed_commit_preserves_existing_data(
    spark, store, tmp_path, monkeypatch, step
):
    def raise_os_error(*_):
        raise OSError("failed on purpose")

    rows_before = collect_sorted_rows(store.read())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(storage.Folder, step, raise_os_error)
        store.upsert(make_readings_df(spark, (0, "a", 1), (5, "lost", 1)))
    reopened_store = VersionedStore(spark, str(tmp_path), READINGS)
    assert collect_sorted_rows(reopened_store.read()) == rows_before
    reopened_store.upsert(make_readings_df(spark, (0, "a", 2)))
    assert collect_sorted_rows(store.read()) == [
        (0, None, 9),
        (0, "a", 2),
        *rows_before[2:],
    ]


def test_upserts_are_compacted_and_superseded_paths_are_listed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("logwake.sinks.versioned.MERGE_FANOUT", 3)
    monkeypatch.setattr("logwake.sinks.versioned._VERSIONS_PER_LISTING", 4)
    store = VersionedStore(spark, str(tmp_path), READINGS)
    expected = {}
    for value in range(11):
        expected[str(value % 5)] = value
        store.upsert(make_readings_df(spark, (0, str(value % 5), value)))
    reopened_df = VersionedStore(spark, str(tmp_path), READINGS).read()
    assert collect_sorted_rows(reopened_df.drop("time")) == sorted(expected.items())

    active_dirs = {
        Path(urlsplit(file).path).parent for file in reopened_df.inputFiles()
    }
    assert len(active_dirs) == 3
    all_dirs = {file.parent for file in list_data_files(store.path)}
    assert set(map(Path, store.superseded())) == all_dirs - active_dirs


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = Table("log", READINGS.columns, partitions=("name",), versioned=True)
    for batch_id in (0, 0, 1, 0, 1):
        batch_df = make_readings_df(spark, (0, None, batch_id), (0, "a/b*", batch_id))
        VersionedStore(spark, str(tmp_path), table).append(batch_df, batch_id)
    store = VersionedStore(spark, str(tmp_path), table)
    for name in (None, "a/b*"):
        assert collect_sorted_rows(store.read_partitions([name])) == [
            (0, name, 0),
            (0, name, 1),
        ]


def test_upsert_does_not_read_unaffected_partitions(spark, store):
    [next_day_dir] = Path(store.path).glob(f"*/period_start={int(at(DAY).timestamp())}")
    # Add a corrupt file so that any read of this partition fails.
    (next_day_dir / "damaged.parquet").write_text("not Parquet")
    updates_df = make_readings_df(spark, (10, "a", 1))
    store.upsert(updates_df)
    assert collect_sorted_rows(store.read_around(updates_df)) == [
        (0, None, 9),
        (0, "a", 9),
        (10, "a", 1),
    ]


def test_read_around_prunes_out_of_range_partitions(spark, store):
    end_of_day_df = make_readings_df(spark, (2 * DAY - 1, "x", 0))
    assert collect_sorted_rows(store.read_around(end_of_day_df)) == [(DAY, "a", 9)]
    assert len(collect_sorted_rows(store.read_around(end_of_day_df, DAY))) == 4
    assert collect_sorted_rows(store.read_around(make_readings_df(spark))) == []


def test_base_store_read_around_filters_by_time_range(spark, store):
    in_range_df = Store.read_around(
        store, make_readings_df(spark, (15, "x", 0), (DAY - 5, "x", 0)), 5
    )
    assert collect_sorted_rows(in_range_df) == [(10, "a", 9), (DAY, "a", 9)]
    assert collect_sorted_rows(Store.read_around(store, make_readings_df(spark))) == []


def test_invalid_or_missing_upsert_key_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="part of its key"):
        Table("t", READINGS.columns, key=("name",), time_column="time")
    with pytest.raises(ValueError, match="no key"):
        ParquetStore(spark, str(tmp_path), Table("t", READINGS.columns)).upsert(
            make_readings_df(spark)
        )


def test_mongo_store_configures_connector_to_replace_by_key(spark, tmp_path):
    output_dir = str(tmp_path)

    class RecordingWriter(DataSourceWriter):
        def __init__(self, call):
            self.call = call

        def write(self, rows):
            record = {**self.call, "names": [row.name for row in rows]}
            Path(output_dir, f"{uuid.uuid4().hex}.json").write_text(json.dumps(record))
            return WriterCommitMessage()

    class FakeMongoDataSource(DataSource):
        """Fake MongoDB connector that records write calls."""

        @classmethod
        def name(cls):
            return "mongodb"

        def writer(self, schema, overwrite):
            return RecordingWriter({"overwrite": overwrite, **self.options})

    spark.dataSource.register(FakeMongoDataSource)
    uri = "mongodb://db.example/logs"
    store = open_store(spark, uri, READINGS)
    assert isinstance(store, MongoStore)
    assert not store.upsert(make_readings_df(spark))
    store.overwrite(make_readings_df(spark, (0, "whole", 1)).coalesce(1))
    store.upsert(make_readings_df(spark, (0, "changed", 1)).coalesce(1))

    calls = [json.loads(file.read_text()) for file in tmp_path.glob("*.json")]
    connection_options = {"connection.uri": uri, "collection": "readings"}
    upsert_options = {"operationtype": "replace", "idfieldlist": "time,name"}
    assert sorted(calls, key=lambda call: call["overwrite"]) == [
        {
            **connection_options,
            **upsert_options,
            "overwrite": False,
            "names": ["changed"],
        },
        {**connection_options, "overwrite": True, "names": ["whole"]},
    ]


def test_print_rows_sorts_output_without_truncating(spark, capsys):
    print_rows(
        "Title", make_readings_df(spark, (0, "z" * 60, 2), (0, "y" * 60, 1)), ["value"]
    )
    output = capsys.readouterr().out
    assert 0 == output.index("Title") < output.index("y" * 60) < output.index("z" * 60)


def make_stub_session(master, settings):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert storage.new_shared_path(session, "stage").startswith("hdfs:///shared/stage-")
    assert session.sparkContext.folder == "hdfs:///shared/"


def test_shared_folder_requires_checkpoint_dir_outside_local_mode():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_stub_session("yarn", {}))
    local_session = make_stub_session("local[2]", {})
    assert storage.get_shared_folder(local_session) == storage.get_shared_folder(
        local_session
    )

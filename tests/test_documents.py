"""End-to-end job tests against a file-backed fake MongoDB connector."""

import hashlib
import pickle
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from logwake.jobs import live, reports
from tests.logs import line, collect_sorted_rows, write_log


@pytest.fixture
def database(spark, tmp_path):
    """Register a fake that follows the MongoDB connector's documented options; return a dummy URI."""
    root_dir = str(tmp_path / "database")

    class FakeCollection(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.folder = Path(root_dir, options["collection"])
            self.folder.mkdir(parents=True, exist_ok=True)
            is_replace = options.get("operationType") == "replace"
            self.key = options["idFieldList"].split(",") if is_replace else None

        def read(self, partition):
            return (pickle.loads(file.read_bytes()) for file in self.folder.iterdir())

        def write(self, rows):
            for row in rows:
                document_key = repr([row[name] for name in self.key or row.asDict()])
                document_path = (
                    self.folder / hashlib.sha256(document_key.encode()).hexdigest()
                )
                document_path.write_bytes(pickle.dumps(tuple(row)))
            return WriterCommitMessage()

    class FakeMongoDataSource(DataSource):
        @classmethod
        def name(cls):
            return "mongodb"

        def reader(self, schema):
            return FakeCollection(self.options)

        def writer(self, schema, overwrite):
            collection = FakeCollection(self.options)
            for document_path in collection.folder.iterdir() if overwrite else ():
                document_path.unlink()
            return collection

    spark.dataSource.register(FakeMongoDataSource)
    return "mongodb://db.example/logs"


def test_report_overwrites_collection(spark, database, tmp_path):
    for ip in ("first", "second"):
        source = write_log(tmp_path / f"{ip}.log", [line(ip=ip)])
        assert collect_sorted_rows(reports.run_top_ips(spark, source, database)) == [
            (ip, 1)
        ]


def test_monitor_upserts_documents_and_clears_them_on_new_checkpoint(
    spark, database, tmp_path
):
    def run_monitor(feed_name):
        source = str(tmp_path / feed_name)
        checkpoint = str(tmp_path / f"{feed_name}-record")
        stored_df = live.run_error_monitor(
            spark, source, database, checkpoint, drain=True
        )
        return collect_sorted_rows(stored_df.select("code", "count"))

    write_log(tmp_path / "old/one.log", [line(0, 404), line(0, 500)])
    assert run_monitor("old") == [("404", 1), ("500", 1)]
    write_log(tmp_path / "old/two.log", [line(9, 404)])
    assert run_monitor("old") == [("404", 2), ("500", 1)]
    write_log(tmp_path / "new/one.log", [line(60, 500)])
    assert run_monitor("new") == [("500", 1)]

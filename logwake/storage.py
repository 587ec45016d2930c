"""Materialize intermediate results on shared storage so that they survive executor loss.

Everything is written under the folder configured in ``spark.checkpoint.dir``. Results are read
lazily, so this module never deletes them: set a retention policy on that folder.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from logwake.session import is_local, temporary_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="logwake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so that later plans do not recompute them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Like :func:`materialize`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    checkpointed_df = materialize(rows.observe(observation, *metric_cols))
    return checkpointed_df, Row(**observation.get)


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so join planning has accurate size statistics."""
    staging_path = new_shared_path(rows.sparkSession, "stage")
    rows.write.parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_path)


def materialize_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize_as_table`, but delete the shuffle files once the write completes.

    A long job then needs local disk only for its largest step. Concurrent calls are serialized.
    """
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize_as_table(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` within a block and unpersist on exit, so loops do not leak storage.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


class Folder:
    """A base path on any Hadoop file system. Methods take relative paths; "." is the base path."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_local(self) -> bool:
        return self._files.getScheme() == "file"

    def exists(self, name: str = ".") -> bool:
        return self._files.exists(self._child(name))

    def create(self, name: str) -> None:
        self._files.mkdirs(self._child(name))

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def entry_names(self, name: str) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(name))
        ]

    def depth(self) -> int:
        """Return this folder's depth from the root, or its parent's depth if the path is a file."""
        depth = self._files.makeQualified(self._path).depth()
        return depth - 1 if self._files.isFile(self._path) else depth

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not move {name} to {new_name} in {self._path}.")

    def _child(self, name: str) -> JavaObject:
        return self._new_path(self._path, name)

"""Versioned Parquet tables that support updates while keeping data files immutable."""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, explode, row_number, sequence, unix_seconds
from pyspark.sql.types import StructType

from logwake.functions.times import period_index, period_start, add_seconds
from logwake.sinks.table import Store, Table
from logwake.storage import Folder

# Partition column for time-partitioned tables: the period start in epoch seconds.
PERIOD_COLUMN = "period_start"

# Number of same-level writes in a partition that are compacted into one at the next level.
MERGE_FANOUT = 10

# Versions between full layout snapshots. Those in between record only the changed partitions.
_VERSIONS_PER_LISTING = 50

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Sentinel compaction level for a full partition overwrite.
_WHOLE = -1

# Maps each partition folder to its (write folder, compaction level) pairs, oldest first.
Layout = dict[str, list[tuple[str, int]]]


class VersionedStore(Store):
    """A Parquet table at ``<target>/<table name>`` with atomic commits.

    Each write goes to a new folder and becomes visible only once a version file references it, so
    a failed write leaves the table unchanged. Upserts write only the changed rows. Always read
    through this class: replaced rows remain on disk until the table's owner deletes the
    :meth:`superseded` paths. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, target: str, table: Table):
        super().__init__(spark, table)
        self.path = f"{target.rstrip('/')}/{table.name}"
        self._folder = Folder(spark, self.path)
        self._partitions = (
            [PERIOD_COLUMN] if table.time_column else list(table.partitions)
        )
        self._version = 0
        self._batch = -1
        self._known = {}

    def read(self) -> DataFrame:
        return self._rows(self._layout())

    def read_partitions(self, values: Iterable[str | None]) -> DataFrame:
        """Scan only the partitions with these values, as returned by :meth:`partitions_of`."""
        return self._rows(self._layout(set(values)))

    def read_around(self, df: DataFrame, margin_seconds: int = 0) -> DataFrame:
        time_col = self.table.time_column
        period_seconds = self.table.period_seconds
        offsets = (-margin_seconds, margin_seconds)
        bounds = (
            period_index(add_seconds(time_col, offset), period_seconds)
            for offset in offsets
        )
        periods = df.select(explode(sequence(*bounds))).distinct().collect()
        return self.read_partitions(str(row[0] * period_seconds) for row in periods)

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct partition values in ``df`` as strings."""
        values_df = df.select(col(self._partitions[0]).cast("string")).distinct()
        return [row[0] for row in values_df.collect()]

    def grown_partitions(self) -> list[str | None]:
        """Return the partitions with appends or upserts since their last overwrite."""
        layout = self._layout()
        return [
            _parse_partition_value(name)
            for name, writes in layout.items()
            if writes[-1][1] != _WHOLE
        ]

    def overwrite(self, df: DataFrame) -> None:
        self._publish(self._write(df, _WHOLE), keep_others=False)

    def reset(self) -> None:
        self._publish({}, keep_others=False)

    def replace_partitions(
        self,
        df: DataFrame,
        emptied: Iterable[str | None] = (),
        check: Callable[[DataFrame], object] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others listed in ``emptied``.

        ``check`` validates the written rows before the commit and can abort it by raising.
        """
        staged = self._write(df, _WHOLE)
        if check:
            check(self._rows(staged))
        self._publish({name: [] for name in self._layout(set(emptied))} | staged)

    def append(self, df: DataFrame, batch: int) -> None:
        """Append a batch unless it or a later one is already committed. Batch IDs start at 0."""
        layout = self._layout()
        if batch > self._batch and (staged := self._write(df, 0)):
            self._publish(
                {name: layout.get(name, []) + staged[name] for name in staged},
                batch=batch,
            )

    def upsert(self, df: DataFrame) -> bool:
        self.table.required_key()
        if df.isEmpty():
            return False
        layout = self._layout()
        staged = self._write(df, 0)
        self._publish(
            self._merged({name: layout.get(name, []) + staged[name] for name in staged})
        )
        return True

    def superseded(self) -> list[str]:
        """List unreferenced data folders, safe to delete once no reader or writer is active."""
        referenced = set(self._folders(self._layout()))
        entries = self._folder.entry_names(".") if self._folder.exists() else []
        on_disk = (
            self._contents(entry, 0) for entry in entries if entry.startswith("write=")
        )
        return sorted(
            {path for layout in on_disk for path in self._folders(layout)} - referenced
        )

    def _merged(self, layout: Layout, level: int = 0) -> Layout:
        """Recursively compact same-level writes, keeping write amplification logarithmic."""
        to_compact = {
            name: writes[-MERGE_FANOUT:]
            for name, writes in layout.items()
            if [write_level for _, write_level in writes[-MERGE_FANOUT:]]
            == [level] * MERGE_FANOUT
        }
        if not to_compact:
            return layout
        compacted = self._write(self._rows(to_compact), level + 1)
        changes = {
            name: layout[name][:-MERGE_FANOUT] + compacted[name] for name in to_compact
        }
        return self._merged(layout | changes, level + 1)

    def _rows(self, layout: Layout) -> DataFrame:
        multi_write = {
            name: writes for name, writes in layout.items() if len(writes) > 1
        }
        if not (multi_write and self.table.key):
            return self._scan(layout).select(*self.table.schema.names)
        row_num = row_number().over(
            Window.partitionBy(*self.table.key).orderBy(desc("write"))
        )
        latest_df = (
            self._scan(multi_write).withColumn("write", row_num).where("write = 1")
        )
        single_write = {
            name: writes for name, writes in layout.items() if name not in multi_write
        }
        return latest_df.select(*self.table.schema.names).union(
            self._rows(single_write)
        )

    def _scan(self, layout: Layout) -> DataFrame:
        if not layout:
            return self.table.empty(self.spark)
        schema = StructType([*self.table.schema]).add("write", "string")
        return self.spark.read.load(
            self._folders(layout), "parquet", schema, basePath=self.path
        )

    def _folders(self, layout: Layout) -> list[str]:
        pairs = (
            (write_dir, name)
            for name, writes in layout.items()
            for write_dir, _ in writes
        )
        return [
            f"{self.path}/{write_dir}/{name}".rstrip("/") for write_dir, name in pairs
        ]

    def _write(self, df: DataFrame, level: int) -> Layout:
        table = self.table
        df = table.conform(df)
        if table.time_column:
            start_time = period_start(table.time_column, table.period_seconds)
            df = df.withColumn(PERIOD_COLUMN, unix_seconds(start_time))
        self._layout()
        write_dir = f"write={self._version + 1:012d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.path}/{write_dir}", partitionBy=self._partitions)
        return self._contents(write_dir, level)

    def _contents(self, write_dir: str, level: int) -> Layout:
        partitions = (
            name for name in self._folder.entry_names(write_dir) if "=" in name
        )
        return {
            name: [(write_dir, level)]
            for name in (partitions if self._partitions else [""])
        }

    def _layout(self, values: set[str | None] | None = None) -> Layout:
        """Refresh and return the current layout, optionally filtered by partition value."""
        latest_version = self._latest_version()
        new_commits = []
        for version in range(latest_version, self._version, -1):
            new_commits.append(
                json.loads(self._folder.read(_version_file_path(version)))
            )
            if new_commits[-1]["complete"]:
                break
        for commit in reversed(new_commits):
            self._known = _merge_layout(
                {} if commit["complete"] else self._known, commit["partitions"]
            )
            self._batch = commit["batch"]
        self._version = latest_version
        if values is None:
            return self._known
        return {
            name: writes
            for name, writes in self._known.items()
            if _parse_partition_value(name) in values
        }

    def _latest_version(self) -> int:
        """Find the latest version by galloping search; contiguous versions need no listing."""
        latest, step = self._version, 1
        while step:
            if self._folder.exists(_version_file_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _publish(
        self, changes: Layout, keep_others: bool = True, batch: int | None = None
    ) -> None:
        layout = self._layout()
        snapshot_due = keep_others and self._version % _VERSIONS_PER_LISTING == 0
        commit = {
            "complete": snapshot_due or not keep_others,
            "partitions": _merge_layout(layout, changes) if snapshot_due else changes,
            "batch": self._batch if batch is None else batch,
        }
        temp_path = f"_versions/draft-{uuid.uuid4().hex}"
        self._folder.write(temp_path, json.dumps(commit).encode())
        self._folder.move(temp_path, _version_file_path(self._version + 1))


def _version_file_path(version: int) -> str:
    return f"_versions/{version}.json"


def _merge_layout(layout: Layout, changes: Mapping[str, Sequence]) -> Layout:
    return {name: writes for name, writes in {**layout, **changes}.items() if writes}


def _parse_partition_value(partition_dir: str) -> str | None:
    value = unquote(partition_dir.partition("=")[2])
    return None if value == _NULL_PARTITION else value

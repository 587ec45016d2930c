"""Deduplicates lines across documents using an LSM-style index of sorted runs of line hashes.

A line's *key* is the line with surrounding whitespace trimmed and ASCII letters lowercased. Lines
with a given key are all kept in the first document containing it and removed from later documents.
"""

import re
import uuid
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    octet_length,
    percentile_approx,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from logwake.llm.arrays import Ragged
from logwake.llm.documents import ROW_KEY, select_keyed_texts, join_row_results
from logwake.llm.tasks import Columns, map_texts
from logwake.operators.joins import materialize_lookup
from logwake.session import shuffle_partitions, temporary_settings
from logwake.storage import Folder, new_shared_path, materialize_and_release_shuffles

# Lets a join rely on the order within each bucket instead of sorting a run again.
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}

_RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-[0-9a-f]+")
_RUN_SCHEMA = "key binary, doc_id long"
_COMPLETION_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class SortedRun:
    """Metadata for a run of the keys first seen in a range of batches, each with its ``doc_id``."""

    name: str
    level: int
    first_batch: int
    last_batch: int
    buckets: int


class LineIndex:
    """A persistent index of line keys from all processed batches, reusable across sessions.

    A run is a bucketed Parquet table sorted by 128-bit key, so a batch can be merge-joined without
    shuffling or sorting the run. Whenever a level has ``fanout`` runs, they are compacted into one
    on the next level, which keeps the number of runs logarithmic. Runs are immutable and visible
    only once complete, so a batch can be retried after any failure. Only one writer is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fanout: int = 4,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("A compaction needs at least two runs.")
        self._spark = spark
        self._path = path
        self._fanout = fanout
        self._folder = Folder(spark, path)
        stored_runs = self._complete_runs()
        self._buckets = (
            stored_runs[0].buckets
            if stored_runs
            else buckets or shuffle_partitions(spark)
        )

    def deduplicate(
        self, docs: DataFrame, batch: int, min_chars: int = 10
    ) -> DataFrame:
        """Deduplicate as in :func:`remove_repeated_lines`, giving earlier batches precedence.

        Batch numbers must increase. Replaying a previously added batch is idempotent.
        """
        lines = materialize_and_release_shuffles(compute_line_keys(docs, min_chars))
        return _remove_duplicate_lines(docs, lines, self.add(lines, batch))

    def add(self, lines: DataFrame, batch: int) -> DataFrame:
        """Index a :func:`compute_line_keys` batch. Return new keys with their first ``doc_id``."""
        stored_runs = self._complete_runs()
        for run in stored_runs:
            if run.level == 0 and run.first_batch == batch:
                return self._read(run)
        if batch < 0 or any(run.last_batch >= batch for run in stored_runs):
            raise ValueError(
                f"Batch {batch} does not follow the batches in {self._path}."
            )
        self._compact()
        return self._read(self._write(self.unseen(lines), 0, batch, batch))

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the line keys not yet in the index, each with its first ``doc_id``."""
        keys = lines.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
        if self._buckets != shuffle_partitions(self._spark):
            keys = keys.repartition(self._buckets, "key")
        for run in self.runs():
            # Spark would push a plain anti-join below the aggregate that deduplicates hot keys.
            seen = self._read(run).select("key", lit(True).alias("seen")).hint("merge")
            keys = keys.join(seen, "key", "left").where(isnull("seen")).drop("seen")
        return keys

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first. Superseded runs are only used to replay batches."""
        active_runs = []
        for run in sorted(
            self._complete_runs(), key=lambda run: (run.first_batch, -run.level)
        ):
            if not active_runs or run.first_batch > active_runs[-1].last_batch:
                active_runs.append(run)
        return active_runs

    def _compact(self) -> None:
        while True:
            latest_runs = self.runs()[-self._fanout :]
            if (
                len(latest_runs) < self._fanout
                or latest_runs[0].level != latest_runs[-1].level
            ):
                return
            run_paths = (f"{self._path}/{run.name}" for run in latest_runs)
            keys = self._spark.read.schema(_RUN_SCHEMA).parquet(*run_paths)
            self._write(
                keys,
                latest_runs[0].level + 1,
                latest_runs[0].first_batch,
                latest_runs[-1].last_batch,
            )

    def _complete_runs(self) -> list[SortedRun]:
        names = self._folder.entry_names(".") if self._folder.exists() else []
        return [
            SortedRun(match[0], *map(int, match.groups()))
            for match in map(_RUN_NAME_PATTERN.fullmatch, sorted(names))
            if match and self._folder.exists(f"{match[0]}/{_COMPLETION_MARKER}")
        ]

    def _write(
        self, keys: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> SortedRun:
        attempt_id = uuid.uuid4().hex
        name = f"level{level}-batches{first_batch}to{last_batch}-buckets{self._buckets}-{attempt_id}"
        writer = keys.repartition(self._buckets, "key").write.option(
            "path", f"{self._path}/{name}"
        )
        writer = writer.bucketBy(self._buckets, "key").sortBy("key")
        with temporary_settings(self._spark, _BUCKET_ORDERING_CONF):
            writer.saveAsTable(f"run_{attempt_id}", "parquet")
        self._spark.sql(f"DROP TABLE run_{attempt_id}")
        self._folder.write(f"{name}/{_COMPLETION_MARKER}", b"")
        return SortedRun(name, level, first_batch, last_batch, self._buckets)

    def _read(self, run: SortedRun) -> DataFrame:
        """Read a run via a short-lived external table, as bucketing requires catalog metadata."""
        table = f"run_{uuid.uuid4().hex}"
        location = re.sub(r"['\\]", r"\\\g<0>", f"{self._path}/{run.name}")
        self._spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (key) "
            f"SORTED BY (key) INTO {run.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 10,
    batches: int = 4,
    fanout: int = 2,
    with_counts: bool = True,
) -> DataFrame:
    """Remove lines whose key also appears in a document with a smaller ``doc_id``.

    The corpus is added to a new :class:`LineIndex` in ``batches`` of ascending ids; the batch count
    does not affect the result. Lines with keys shorter than ``min_chars`` code points are always
    kept. Every row is returned with its ``text`` deduplicated; ``with_counts`` adds ``n_lines``
    (before removal) and ``n_dropped``. Null or empty text counts as one empty line. Rows sharing an
    id are not deduplicated against each other, and rows with a null id are neither deduplicated nor
    indexed.
    """
    spark = docs.sparkSession
    lines = materialize_and_release_shuffles(compute_line_keys(docs, min_chars))
    quantiles = [batch / batches for batch in range(batches)]
    batch_starts = sorted(
        set(lines.agg(percentile_approx("doc_id", quantiles, 1000)).first()[0] or [0])
    )
    index = LineIndex(spark, new_shared_path(spark, "line-index"), fanout)
    first_occurrences = []
    for batch, (start, end) in enumerate(pairwise([None, *batch_starts[1:], None])):
        batch_lines = lines if start is None else lines.where(col("doc_id") >= start)
        batch_lines = (
            batch_lines if end is None else batch_lines.where(col("doc_id") < end)
        )
        first_occurrences.append(index.add(batch_lines, batch))
    return _remove_duplicate_lines(
        docs, lines, reduce(DataFrame.union, first_occurrences), with_counts
    )


def compute_line_keys(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return the ``line`` number and hashed ``key`` of each line that reaches ``min_chars``."""
    texts = select_keyed_texts(docs).where(isnotnull("doc_id"))
    return map_texts(
        texts, partial(_hash_lines, min_chars=min_chars), "line int, key binary"
    )


def _hash_lines(chunk: pa.RecordBatch, min_chars: int) -> Columns:
    lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten())
    line_numbers = Ragged.ranges(
        np.zeros(len(lines), int), lines.value_lengths().to_numpy()
    )
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    key_bytes = (
        keys.take(eligible_indices)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    return {
        "row": line_numbers.rows[eligible_indices],
        "line": line_numbers.values[eligible_indices],
        "key": list(map(xxh3_128_digest, key_bytes)),
    }


def _remove_duplicate_lines(
    docs: DataFrame,
    lines: DataFrame,
    first_occurrences: DataFrame,
    with_counts: bool = True,
) -> DataFrame:
    # Join on a single struct so that frequent lines are partitioned by document, avoiding skew.
    join_key = struct("key", "doc_id").alias("claim")
    duplicates = lines.select(join_key, "text_key", "line").join(
        first_occurrences.select(join_key), "claim", "left_anti"
    )
    duplicates = duplicates.withColumn("doc_id", col("claim.doc_id")).groupBy(*ROW_KEY)
    joined, result_column = join_row_results(
        docs, materialize_lookup(duplicates.agg(collect_set("line").alias("all")))
    )

    text = coalesce("text", lit(""))
    dropped_lines = col(result_column)["all"]
    output_columns = {
        "text": when(isnull(result_column), text).otherwise(
            _drop_lines(text, dropped_lines)
        )
    }
    if with_counts:
        n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
        output_columns["n_lines"] = (n_newlines + 1).cast("long")
        output_columns["n_dropped"] = zeroifnull(array_size(dropped_lines)).cast("long")
    return joined.withColumns(output_columns).drop(result_column)


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the split text to a lambda argument so it is evaluated once rather than once per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]

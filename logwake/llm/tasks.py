"""Runs NumPy and Arrow kernels inside Spark tasks, on batches of bounded size."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logwake.llm.arrays import Ragged, mark_run_starts
from logwake.storage import Folder, new_shared_path

Columns = Mapping[str, pa.Array | np.ndarray | Ragged | list]
Batches = Iterator[pa.RecordBatch]

# Target bytes of text per kernel call. Texts are never split, so the last one may exceed the limit.
CHUNK_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_GROUP_BATCH_ROWS = 50_000
_ARCHIVE_NAME = "logwake.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def map_batches(
    rows: DataFrame,
    kernel: Callable[[Batches], Iterator[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields named columns of any supported array type.

    Sets the session's Arrow batch limit to ``CHUNK_BYTES`` unless one is already configured; the
    setting persists after the call. A batch of 10,000 texts would otherwise use hundreds of
    megabytes of off-heap memory on each executor.
    """
    spark = rows.sparkSession
    spark.conf.set(
        _BATCH_BYTES_CONFIG_KEY,
        spark.conf.get(_BATCH_BYTES_CONFIG_KEY, str(CHUNK_BYTES)),
    )
    with _DISTRIBUTION_LOCK:
        _distribute_package(spark)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        # Share one allocator so that Arrow and NumPy can reuse each other's freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        for columns in kernel(batches):
            arrays = [
                _to_arrow(columns[field.name], field.type) for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    consumed: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply a kernel to chunks of rows, replacing null ``text`` with an empty string first.

    The kernel returns the columns in ``schema``, with one value per input row. To return a
    different number of rows, it adds ``row``: the chunk index of each output row's source. Input
    columns that are neither ``consumed`` nor replaced pass through.
    """
    kernel_schema = StructType.fromDDL(schema)
    # Spark's Arrow functions do not support column names with dots or backticks.
    unsafe_names = (name for name in rows.columns if not name.isidentifier())
    aliases = {name: f"column_{uuid.uuid4().hex}" for name in unsafe_names}
    rows = rows.withColumnsRenamed(aliases)
    excluded_names = {name.lower() for name in [*consumed, *kernel_schema.names]}
    passthrough_fields = [
        field for field in rows.schema if field.name.lower() not in excluded_names
    ]

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in _iter_text_chunks(batches):
            columns = kernel(chunk)
            passthrough = chunk.select([field.name for field in passthrough_fields])
            passthrough = (
                passthrough.take(columns["row"]) if "row" in columns else passthrough
            )
            yield {
                **columns,
                **dict(zip(passthrough.column_names, passthrough.columns)),
            }

    mapped = map_batches(
        _sanitize_text(rows),
        process_partition,
        StructType([*passthrough_fields, *kernel_schema]),
    )
    return mapped.withColumnsRenamed({alias: name for name, alias in aliases.items()})


def aggregate_text_counts(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum counts over all rows into a fixed-shape array, which the kernel updates per chunk."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(shape, np.int64)
        for chunk in _iter_text_chunks(batches):
            kernel(chunk, counts)
        cells = np.flatnonzero(counts)
        yield {"cell": cells, "count": counts.flat[cells]}

    partial_counts = map_batches(
        _sanitize_text(rows), count_partition, "cell int, count long"
    )
    summed = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    totals = np.zeros(shape, np.int64)
    totals.flat[summed["cell"].to_numpy()] = summed["count"].to_numpy()
    return totals


def map_groups(
    rows: DataFrame,
    key: str,
    sort_cols: Sequence[str],
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply a kernel to sorted batches of complete groups. The caller must bound the group size."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        return map(kernel, _rebatch_by_group(batches, key))

    return map_batches(
        rows.repartition(key).sortWithinPartitions(key, *sort_cols),
        process_partition,
        schema,
    )


def _rebatch_by_group(batches: Batches, key: str) -> Batches:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if buffer.num_rows >= _GROUP_BATCH_ROWS or buffer.nbytes >= CHUNK_BYTES:
            last_group_start = np.flatnonzero(mark_run_starts(buffer[key].to_numpy()))[
                -1
            ]
            if last_group_start:
                yield buffer[:last_group_start]
                buffer = buffer[last_group_start:]
    if buffer is not None:
        yield buffer


def _sanitize_text(rows: DataFrame) -> DataFrame:
    return rows.withColumn("text", make_valid_utf8(coalesce("text", lit(""))))


def _iter_text_chunks(batches: Batches) -> Batches:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        chunk_starts = np.flatnonzero(
            mark_run_starts((np.cumsum(sizes) - sizes) // CHUNK_BYTES)
        )
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch[start:end]


def _to_arrow(
    column: pa.Array | np.ndarray | Ragged | list, kind: pa.DataType
) -> pa.Array:
    if isinstance(column, Ragged):
        offsets = pa.array(column.offsets, pa.int32())
        return pa.ListArray.from_arrays(
            offsets, _to_arrow(column.values, kind.value_type), kind
        )
    if isinstance(column, np.ndarray):
        # Spark has no unsigned integers, so reinterpret uint64 hashes as int64.
        column = pa.array(
            column.view(np.int64) if column.dtype == np.uint64 else column
        )
    return column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)


def _distribute_package(spark: SparkSession) -> None:
    """Ship the package so executors can import the kernels, unless it is already distributed."""
    sc = spark.sparkContext
    distributed_files = [
        *sc.listFiles,
        *sc.getConf().get("spark.submit.pyFiles", "").split(","),
    ]
    if any(path.endswith(_ARCHIVE_NAME) for path in distributed_files):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("logwake"), "logwake"):
            archive.writestr(name, source)
    folder = new_shared_path(spark, "library")
    Folder(spark, folder).write(_ARCHIVE_NAME, buffer.getvalue())
    sc.addPyFile(f"{folder}/{_ARCHIVE_NAME}")


def _iter_source_files(package: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()

"""Join helpers for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from logwake.functions.measures import sum_or_zero
from logwake.storage import materialize_with_metrics, materialize_as_table

MAX_BROADCAST_BYTES = 32 << 20

NUM_SALT_BUCKETS = 1024

# Upper bound on the size of one value in a row, excluding string or binary content.
_VALUE_BYTES = 24


def estimate_total_bytes(rows: DataFrame, among: Column | None = None) -> Column:
    """Return an aggregate upper bound on the rows' memory use, optionally filtered by ``among``."""
    row_bytes = sum(
        _estimate_value_bytes(col(f"`{field.name}`"), field.dataType)
        for field in rows.schema
    )
    return sum_or_zero(row_bytes if among is None else when(among, row_bytes))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    fixed_bytes = lit(_VALUE_BYTES).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        return fixed_bytes + zeroifnull(octet_length(value))
    if isinstance(kind, AtomicType):
        return fixed_bytes
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            fixed_bytes,
        )
    if isinstance(kind, ArrayType):
        array_bytes = aggregate(
            value,
            fixed_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return coalesce(array_bytes, fixed_bytes)
    raise TypeError(f"Cannot bound the size of a {kind.simpleString()}.")


def broadcast_if_small(rows: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within the broadcast threshold."""
    return broadcast(rows) if size_in_bytes <= MAX_BROADCAST_BYTES else rows


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join whose other side may have skewed keys.

    The lookup is measured and broadcast if small. A larger one reaches the join through a plain
    shuffle, which lets adaptive query execution (AQE) split skewed partitions. AQE does not split
    a join that reads directly from an aggregation.
    """
    materialized, metrics = materialize_with_metrics(
        rows, bytes=estimate_total_bytes(rows)
    )
    return broadcast_if_small(materialized, metrics.bytes)


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize_lookup`, but table-backed so size estimates don't grow in loops."""
    observation = Observation()
    materialized = materialize_as_table(
        rows.observe(observation, estimate_total_bytes(rows).alias("bytes"))
    )
    return broadcast_if_small(materialized, observation.get["bytes"])


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a lookup with unique keys, salting each key across many tasks.

    Use this before an aggregation on the same keys, where AQE skips skew handling by default.
    Each lookup row is replicated only to the salt values that occur for its key.
    ``rows`` is read twice, so pass a materialized DataFrame.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(*salt_cols), lit(NUM_SALT_BUCKETS)))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")

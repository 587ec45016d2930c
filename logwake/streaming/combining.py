"""Map-side pre-aggregation, so that stateful operators do not shuffle every row of a hot key."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def pre_aggregate_within_partitions(df: DataFrame, **aggregates: str) -> DataFrame:
    """Partially aggregate the rows of each Arrow batch, without a shuffle or state.

    ``aggregates`` maps column names to "sum", "min" or "max". All other columns form the grouping
    key. A key may still appear several times, but only once per batch of about 10,000 input rows.
    """
    columns = df.columns
    group_keys = [name for name in columns if name not in aggregates]
    result_columns = [
        f"{name}_{aggregates[name]}" if name in aggregates else name for name in columns
    ]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(group_keys, use_threads=False)
            aggregated = groups.aggregate(list(aggregates.items())).select(
                result_columns
            )
            yield from aggregated.rename_columns(columns).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema.toNullable())

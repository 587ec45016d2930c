"""Table definitions and the interface shared by all stores."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds
from pyspark.sql.types import StructType

from logwake.functions.times import DAY


@dataclass(frozen=True)
class Table:
    """A named output table with a fixed schema.

    ``key`` identifies a row for upserts. File-based tables are partitioned either by the
    ``partitions`` columns or by periods of the timestamp ``time_column``, which must be part of
    the key. A table updated in place must be ``versioned`` and have at most one partition column.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partitions: tuple[str, ...] = ()
    time_column: str | None = None
    period_seconds: int = DAY
    versioned: bool = False

    def __post_init__(self) -> None:
        if self.time_column is not None and self.time_column not in self.key:
            raise ValueError(f"The time column of {self.name} must be part of its key.")
        if self.versioned and len(self.partitions) > 1:
            raise ValueError(
                f"The versioned table {self.name} can have one partition column only."
            )

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_columns = ", ".join(f"NULL AS `{name}`" for name in self.schema.names)
        return self.conform(spark.sql(f"SELECT {null_columns} LIMIT 0"))

    def required_key(self) -> tuple[str, ...]:
        """Return the key columns, or raise ``ValueError`` if the table has no key."""
        if not self.key:
            raise ValueError(f"{self.name} has no key.")
        return self.key


class Store(ABC):
    """Storage backend for a single table. All writes are idempotent."""

    def __init__(self, spark: SparkSession, table: Table):
        self.spark = spark
        self.table = table

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written."""

    @abstractmethod
    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""

    @abstractmethod
    def upsert(self, df: DataFrame) -> bool:
        """Upsert rows by key and return whether any were written.

        ``df`` must have unique keys and may be read several times, so persist or materialize it.
        """

    def read_around(self, df: DataFrame, margin_seconds: int = 0) -> DataFrame:
        """Read at least the stored rows within ``margin_seconds`` of any timestamp in ``df``.

        This lets a stream look up the rows affected by a micro-batch without a full table scan.
        """
        time_col = self.table.time_column
        min_epoch, max_epoch = df.agg(
            F.min(unix_seconds(time_col)), F.max(unix_seconds(time_col))
        ).first()
        if min_epoch is None:
            return self.table.empty(self.spark)
        bounds = (min_epoch - margin_seconds, max_epoch + margin_seconds + 1)
        start_time, end_time = (timestamp_seconds(lit(bound)) for bound in bounds)
        return self.read().where(col(time_col).between(start_time, end_time))

    def reset(self) -> None:
        """Truncate the table."""
        self.overwrite(self.table.empty(self.spark))

"""Plain Parquet sink, whose output works with any Parquet reader."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logwake.sinks.table import Store, Table
from logwake.storage import Folder


class ParquetStore(Store):
    """A Parquet table at ``<target>/<table name>``. Writes must not read from the table itself.

    Writes tolerate executor loss because Spark publishes files only on job commit. If the
    application fails mid-commit, rerunning it restores the table. Concurrent writers are not
    supported.
    """

    def __init__(self, spark: SparkSession, target: str, table: Table):
        super().__init__(spark, table)
        if table.versioned:
            raise ValueError(f"{table.name} is versioned; open it with open_store.")
        self.path = f"{target.rstrip('/')}/{table.name}"
        self._folder = Folder(spark, self.path)
        # Store retention cutoffs outside the table so an overwrite cannot restore expired dates.
        self._horizons = Folder(spark, f"{self.path}_expired_before")

    def read(self) -> DataFrame:
        df, cutoff_date = self.files(), self.horizon()
        if cutoff_date:
            date_col = col(self.table.partitions[0])
            df = df.where((date_col >= lit(cutoff_date)) | date_col.isNull())
        return df.select(*self.table.schema.names)

    def exists(self) -> bool:
        """Return whether the table's folder exists."""
        return self._folder.exists()

    def files(self) -> DataFrame:
        """Read all rows on disk, including expired rows that have not been deleted yet."""
        if not self.exists():
            return self.table.empty(self.spark)
        return self.spark.read.schema(self.table.schema).parquet(self.path)

    def horizon(self) -> datetime.date | None:
        """Return the retention cutoff (the earliest unexpired date), or ``None`` if unset."""
        cutoff_dates = (
            self._horizons.entry_names(".") if self._horizons.exists() else []
        )
        return max(map(datetime.date.fromisoformat, cutoff_dates), default=None)

    def expire_before(self, cutoff_date: datetime.date) -> None:
        """Immediately and permanently expire earlier dates in the first partition column."""
        self._horizons.create(cutoff_date.isoformat())

    def overwrite(self, df: DataFrame) -> None:
        self._write(df, "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others untouched."""
        self._write(df, "dynamic")

    def upsert(self, df: DataFrame) -> bool:
        self.table.required_key()
        raise ValueError(f"Upserts need {self.table.name} to be versioned.")

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = self.table.conform(df).write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.path, "overwrite", list(self.table.partitions))

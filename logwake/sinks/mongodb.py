"""MongoDB sink, using the MongoDB Connector for Spark (version 10 or later)."""

from pyspark.sql import DataFrame, SparkSession

from logwake.sinks.table import Store, Table

FORMAT = "mongodb"


def is_mongodb_uri(target: str) -> bool:
    """Return whether ``target`` is a MongoDB URI rather than a folder path."""
    return target.startswith(("mongodb://", "mongodb+srv://"))


class MongoStore(Store):
    """A table stored as a collection of the same name, in the database given by the URI."""

    def __init__(self, spark: SparkSession, uri: str, table: Table):
        super().__init__(spark, table)
        self._options = {"connection.uri": uri, "collection": table.name}

    def read(self) -> DataFrame:
        return self.spark.read.load(
            format=FORMAT, schema=self.table.schema, **self._options
        )

    def overwrite(self, df: DataFrame) -> None:
        self._save(df, "overwrite")

    def upsert(self, df: DataFrame) -> bool:
        id_fields = ",".join(self.table.required_key())
        if df.isEmpty():
            return False
        self._save(df, "append", operationType="replace", idFieldList=id_fields)
        return True

    def _save(self, df: DataFrame, mode: str, **options: str) -> None:
        self.table.conform(df).write.save(
            format=FORMAT, mode=mode, **self._options, **options
        )

"""Output sinks: Parquet folders, MongoDB collections and the console."""

from pyspark.sql import SparkSession

from logwake.sinks.mongodb import MongoStore, is_mongodb_uri
from logwake.sinks.parquet import ParquetStore
from logwake.sinks.table import Store, Table
from logwake.sinks.versioned import VersionedStore

__all__ = [
    "MongoStore",
    "ParquetStore",
    "Store",
    "Table",
    "VersionedStore",
    "open_folder",
    "open_store",
]


def open_store(spark: SparkSession, target: str, table: Table) -> Store:
    """Open the store for ``table``. ``target`` is a ``mongodb://host/database`` URI or a folder."""
    return (MongoStore if is_mongodb_uri(target) else open_folder)(spark, target, table)


def open_folder(
    spark: SparkSession, target: str, table: Table
) -> ParquetStore | VersionedStore:
    """Open the plain or versioned Parquet store for ``table`` in the ``target`` folder."""
    return (VersionedStore if table.versioned else ParquetStore)(spark, target, table)

"""Join per-document results back to their source rows by key, so results need not carry the text."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from logwake.operators.joins import materialize_lookup

# Composite key that identifies a row even when IDs are duplicated or null.
ROW_KEY = ["doc_id", "text_key"]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and ``text`` of each document."""
    return docs.select(col("doc_id").cast("long"), text_key().alias("text_key"), "text")


def join_row_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join one result row per ``ROW_KEY`` as a struct; also return that column's unique name."""
    result_col = f"findings_{uuid.uuid4().hex}"
    result = col(result_col)
    join_condition = col("doc_id").eqNullSafe(result["doc_id"]) & (
        text_key() == result["text_key"]
    )
    return (
        docs.join(results.select(struct("*").alias(result_col)), join_condition, how),
        result_col,
    )


def exclude_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``ROW_KEY`` is not in ``keys_df``, preserving all columns."""
    return join_row_results(
        docs, materialize_lookup(keys_df.select(*ROW_KEY).distinct()), "left_anti"
    )[0]


def keep_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``ROW_KEY`` is in ``keys_df``, preserving all columns."""
    return join_row_results(
        docs, materialize_lookup(keys_df.select(*ROW_KEY).distinct()), "left_semi"
    )[0]


def text_key() -> Column:
    """Return a hash of the ``text`` column, treating null as an empty string."""
    return xxhash64(coalesce("text", lit("")))

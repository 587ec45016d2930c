"""Tests for corpus queries on the sample tables against reference SQL and held-out labels."""

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, size, when

from logwake.llm import language, queries
from logwake.operators import joins
from logwake.session import temporary_settings
from tests.comparison import assert_same_table


@pytest.fixture(params=[joins.MAX_BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"])
def with_and_without_broadcasts(request, spark, monkeypatch):
    """Run with broadcast joins on and off, since lookups on a large corpus are too big to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", request.param)
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(request.param)}
    ):
        yield


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, queries.BASE_QUALITY_COUNTS_SQL),
        (queries.passages_removed, queries.PASSAGES_REMOVED_SQL),
        (queries.lines_removed, queries.LINES_REMOVED_SQL),
        (queries.near_duplicate_components, queries.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.benchmark_contamination, queries.VERBATIM_CONTAMINATION_SQL),
    ],
    ids=["quality", "passages", "lines", "near duplicates", "contamination"],
)
@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_query_matches_reference_sql(spark, shop_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{shop_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(
        query(spark, shop_dir).select(expected.column_names).toArrow(), expected
    )


def test_predicts_held_out_language_labels(spark, shop_dir):
    docs_df = queries.read_corpus_table(spark, shop_dir, "documents")
    masked_df = docs_df.withColumn("lang", when(docs_df.doc_id % 2 == 0, docs_df.lang))
    predictions_df = language.identify_languages(
        language.extract_document_evidence(masked_df)
    ).join(docs_df, "doc_id")
    is_correct = (col("language") == col("lang")) & col("kept")
    assert (
        predictions_df.where("doc_id % 2 = 1")
        .agg(avg(is_correct.cast("int")))
        .first()[0]
        >= 0.99
    )


def test_assigns_language_to_every_document_and_page(spark, shop_dir):
    tables = (
        queries.read_corpus_table(spark, shop_dir, name)
        for name in ("documents", "pages")
    )
    row_counts = [table.count() for table in tables]
    predictions_df = queries.identified_languages(spark, shop_dir)
    assert (
        list(predictions_df.agg(count("doc_id"), count("page_id")).first())
        == row_counts
    )


def test_importance_sample_favours_high_quality_documents(spark, shop_dir):
    labels_df = queries.read_corpus_table(spark, shop_dir, "labels")
    sample_df = queries.importance_sample(spark, shop_dir).join(labels_df, "doc_id")
    retention_by_quality = dict(
        sample_df.groupBy("quality").agg(avg(sample_df.kept.cast("int"))).collect()
    )
    assert retention_by_quality[0] < 0.25 and retention_by_quality[1] > 0.95


def test_each_non_system_turn_has_one_loss_span(spark, shop_dir):
    turns_df = queries.read_corpus_table(spark, shop_dir, "conversations").where(
        "role != 'system'"
    )
    examples_df = queries.chat_perspectives(spark, shop_dir)
    assert examples_df.agg(F.sum(size("loss_spans"))).first()[0] == turns_df.count()

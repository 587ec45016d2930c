"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import pyarrow.parquet as pq

import corpus_pipeline
from logwake.llm.queries import read_corpus_table
from logwake.storage import materialize_as_table
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, with_clashing_columns
from tests.logs import make_arrow_table, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_text("item", 20)


def write_data_folder(data_dir, documents):
    rows = [
        (doc_id, text, "en", None, text and len(text) or None)
        for doc_id, text in documents
    ]
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    benchmark = make_arrow_table([(1, BENCHMARK_ITEM)], "item_id bigint, text string")
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [(n, f"{generate_text(n, 200)}\nA footer on every page") for n in range(20)]
    rows += [
        (20, "1234 5678"),
        (21, None),
        (22, rows[5][1]),
        (23, f"{generate_text(6, 200)} more"),
    ]
    rows += [
        (24, f"{generate_text(24, 90)} {BENCHMARK_ITEM} {generate_text(-24, 90)}"),
        (25, generate_text(25, 3000)),
        rows[7],
    ]
    data_dir = write_data_folder(tmp_path, rows)
    docs_df = with_clashing_columns(read_corpus_table(spark, data_dir, "documents"))
    columns = docs_df.columns
    remaining_ids = set(range(26))
    dropped_ids_by_stage = [{20, 21}, {22}, {23}, {24}, set()]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=True
    ):
        stage_input_df, docs_df = docs_df, materialize_as_table(
            stage(spark, docs_df, data_dir)
        )
        remaining_ids -= dropped_ids
        assert stage_input_df.columns == columns
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == remaining_ids

    expected_docs = [
        rows[0],
        *((n, generate_text(n, 200)) for n in range(1, 20)),
        (25, generate_text(25, 3000)),
    ]
    cleaned_rows = collect_sorted_rows(
        stage_input_df.select("doc_id", "text", "n_chars")
    )
    assert cleaned_rows == [(doc_id, text, len(text)) for doc_id, text in expected_docs]
    assert (
        docs_df.groupBy("sequence_id")
        .sum("length")
        .groupBy()
        .max("sum(length)")
        .first()[0]
        == 4096
    )


def test_handles_edge_case_rows(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_data_folder(tmp_path, EDGE_CASE_ROWS))
    assert [row[0] for row in collect_sorted_rows(packed_df)] == [
        None,
        None,
        -(2**63),
        9004,
        9006,
        9007,
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path, [])).isEmpty()

"""Tests for line deduplication: brute-force parity, incremental indexing and failure recovery."""

import random

import pytest

from logwake.llm import line_dedup
from logwake.llm.line_dedup import LineIndex, compute_line_keys, remove_repeated_lines
from logwake.session import temporary_settings
from logwake.storage import Folder, materialize_as_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    ascii_lower,
    with_clashing_columns,
)
from tests.logs import sort_rows, collect_sorted_rows


def brute_force(rows):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    first_doc_by_line = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for line in text.split("\n"):
            first_doc_by_line.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(normalize(x)) < 10
            or doc_id is None
            or first_doc_by_line[normalize(x)] == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("batches", [1, 6])
def test_keeps_duplicate_line_only_in_first_document_regardless_of_batching(
    spark, batches
):
    rng = random.Random(3)
    line_pool = [f"shared line {n}" for n in range(30)]
    line_pool += [
        "",
        "ééééééééé",
        "éééééééééé",
        "Éééééééééé",
        " SHARED line 1\r",
        "shared line 1\xa0",
    ]
    rows = [
        (n // 2 * 3, "\n".join(rng.choices(line_pool, k=rng.randint(1, 9))))
        for n in range(90)
    ]
    rows += [
        (n, "\n".join(f"long text {x * n}" for x in range(30_000))) for n in (1, 2)
    ] + EDGE_CASE_ROWS
    deduplicated_df = remove_repeated_lines(
        with_clashing_columns(make_documents_df(spark, rows)), batches=batches
    )
    actual = collect_sorted_rows(
        deduplicated_df.select("doc_id", "text", "n_lines", "n_dropped")
    )
    assert actual == sort_rows(brute_force(rows))
    assert collect_sorted_rows(deduplicated_df.select("key", "line").distinct()) == [
        ("extra", "extra")
    ]


def test_runs_are_compacted_by_level_and_joined_without_shuffle_or_sort(
    spark, tmp_path, capsys
):
    def make_batch(batch_id):
        return make_documents_df(
            spark, [(-batch_id, f"line of all batches\nline of batch {batch_id}")]
        )

    path = str(tmp_path / "it's an index")
    for batch_id in range(7):
        LineIndex(spark, path, fanout=2).add(
            compute_line_keys(make_batch(batch_id)), batch_id
        )
    index = LineIndex(spark, path, fanout=2)
    assert [(run.level, run.last_batch) for run in index.runs()] == [
        (2, 3),
        (1, 5),
        (0, 6),
    ]
    assert collect_sorted_rows(index.deduplicate(make_batch(2), 2)) == [
        (-2, "line of batch 2", 2, 1)
    ]

    line_keys_df = materialize_as_table(compute_line_keys(make_batch(9)))
    with temporary_settings(spark, line_dedup._BUCKET_ORDERING_CONF):
        index.unseen(line_keys_df).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("SortMergeJoin"),
        plan.count("Exchange"),
        plan.count("Sort ["),
    ) == (3, 1, 1)
    assert plan.index("Exchange") < plan.index("partial_min")
    assert collect_sorted_rows(index.deduplicate(make_batch(2), 9)) == [(-2, "", 2, 2)]
    with pytest.raises(ValueError, match="does not follow"):
        index.deduplicate(make_batch(8), 8)


def test_uncommitted_run_does_not_mark_lines_as_seen(spark, tmp_path, monkeypatch):
    index = LineIndex(spark, str(tmp_path), buckets=3)
    docs_df = make_documents_df(spark, [(1, "the only line")])
    line_keys_df = compute_line_keys(docs_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "write", lambda *_: 1 / 0)
        index.add(line_keys_df, 0)
    assert collect_sorted_rows(index.deduplicate(docs_df, 1)) == [
        (1, "the only line", 1, 0)
    ]
    assert collect_sorted_rows(index.deduplicate(docs_df, 2)) == [(1, "", 1, 1)]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(remove_repeated_lines(make_documents_df(spark, []))) == []
    )

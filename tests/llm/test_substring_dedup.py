"""Check substring deduplication against a brute-force sliding-window implementation."""

import random

import pytest

from logwake.llm import substring_dedup
from logwake.llm.stretches import deduplicate_spans, find_shared_spans
from logwake.llm.substring_dedup import remove_repeated_passages, find_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.logs import sort_rows, collect_sorted_rows


def brute_force(rows, width):
    def enumerate_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for _, window in enumerate_windows(words_of(text)):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        words, removed_positions = words_of(text), set()
        for start, window in enumerate_windows(words) if doc_id is not None else ():
            removed_positions.update(
                range(start, start + width)
                if first_doc_by_window[window] < doc_id
                else ()
            )
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def assert_matches_brute_force(docs_df, rows, width, **dedup_options):
    deduplicated_df = remove_repeated_passages(docs_df, width, **dedup_options)
    actual = collect_sorted_rows(
        deduplicated_df.select("doc_id", "n_words", "n_removed", "text")
    )
    actual = [(*fields, words_of(text)) for *fields, text in actual]
    assert sort_rows(actual) == sort_rows(brute_force(rows, width))


@pytest.mark.parametrize(("width", "subtree_size"), [(1, 5), (9, 3), (10, 1000)])
def test_matches_brute_force_on_two_word_vocabulary(spark, width, subtree_size):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 70)))) for n in range(40)]
    rows += [(50, "a " * 90), (51, "a b " * 40), (52, "a " * 200), (53, "b a " * 30)]
    assert_matches_brute_force(
        make_documents_df(spark, rows), rows, width, subtree_size=subtree_size
    )


def test_removes_50_word_but_not_49_word_duplicates_with_edge_case_rows(spark):
    passage = generate_text("passage", 120).split()
    long_text = generate_text("long", 60_000)
    excerpts = {n: " ".join(passage[n : n + 48 + n]) for n in range(1, 9)}
    rows = [
        (n, f"{generate_text(n, n)} {excerpt} {generate_text(-n, 9)}")
        for n, excerpt in excerpts.items()
    ]
    rows += [
        (0, "\n".join(passage)),
        (None, " ".join(passage)),
        (20, f"{generate_text('own', 60)} " * 2),
    ]
    rows += [
        (30, long_text),
        (31, long_text[1000:]),
        (31, long_text[1000:]),
        (31, long_text[:900]),
    ]
    rows += [
        (40, generate_text("same id", 70)),
        (40, generate_text("same id", 60)),
        *EDGE_CASE_ROWS,
    ]
    assert_matches_brute_force(
        with_clashing_columns(make_documents_df(spark, rows)), rows, 50
    )


def test_preserves_whitespace_and_extra_columns_and_reports_source_document(spark):
    rows = [
        (7, "x one two three y", "a"),
        (8, " Keep\tthis\n\none  two\nthree and\r\nthat ", "b"),
    ]
    docs_df = make_documents_df(spark, rows, ", source string")
    [_, deduplicated_row] = collect_sorted_rows(remove_repeated_passages(docs_df, 3))
    assert deduplicated_row == (8, "b", " Keep\tthis\n\nand\r\nthat ", 7, 3, [[2, 5]])
    assert collect_sorted_rows(find_repeated_passages(docs_df, 3).drop("text_key")) == [
        (8, 2, 5, 7)
    ]


def test_prefix_groups_stay_within_capacity_when_all_documents_share_a_passage(spark):
    texts = (
        f"{generate_text(n, 30)} {generate_text('all', 55)} {generate_text(-n, 30)}"
        for n in range(300)
    )
    docs_df = make_documents_df(spark, enumerate(texts))
    spans_df = deduplicate_spans(docs_df, find_shared_spans(docs_df, 50))
    spans_df = spans_df.selectExpr("*", "size(words) - 49 AS suffixes")
    grouped_df, ungrouped_df = substring_dedup._group_by_prefix(
        spans_df, 50, capacity=20
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(grouped_df.groupBy("prefix").count())
        )
        <= 20
    )
    assert (
        0
        < ungrouped_df.count()
        == spans_df.groupBy().sum("suffixes").first()[0] - grouped_df.count()
    )


def test_fully_removes_duplicates_ending_just_after_passage_that_overflows_subtree(
    spark,
):
    texts = [
        f"{generate_text('footer', 60)} {generate_text(n, n)}" for n in range(1, 26)
    ]
    rows = list(enumerate(texts * 2))
    assert_matches_brute_force(make_documents_df(spark, rows), rows, 50, subtree_size=5)


def test_fully_removes_duplicate_of_row_whose_repeats_overflow_subtree(spark):
    texts = [generate_text(n, 60 + n) for n in range(5)]
    rows = [*enumerate(texts)] * 8 + [*enumerate(texts, start=10)]
    assert_matches_brute_force(make_documents_df(spark, rows), rows, 50, subtree_size=5)


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(make_documents_df(spark, []), [], 50)

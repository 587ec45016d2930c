"""Groups of near duplicates against a comparison of all pairs."""

import itertools
import random

import pytest

from logwake.llm import crowds, shingles
from logwake.llm.chosen_path import build_forest, trees_for_recall
from logwake.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from logwake.storage import materialize_as_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    ascii_lower,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.logs import collect_sorted_rows


def brute_force(rows, width):
    shingle_sets = {}
    for doc_id, text in (row for row in rows if row[0] is not None):
        words = words_of(ascii_lower(text))
        shingle_sets[doc_id] = set(
            zip(*(words[shift:] for shift in range(min(width, len(words)))))
        )
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if (
            left_set
            and right_id not in components[left_id]
            and 100 * len(left_set & right_set) >= 80 * len(left_set | right_set)
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (n, len(shingle_sets[n]), min(components[n]), n == min(components[n]))
        for n in shingle_sets
    )


def get_duplicate_groups(docs_df, width, **options):
    groups_df = find_near_duplicate_groups(docs_df, width, **options)
    return collect_sorted_rows(
        groups_df.select("doc_id", "n_shingles", "component_id", "kept")
    )


def mutate_text(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    rows = []
    for n in range(300):
        words = generate_text(n, 101).split()
        rows += [
            (2 * n, " ".join(words)),
            (2 * n + 1, " ".join(words[: 81 if n % 3 else 80])),
        ]
    actual = get_duplicate_groups(make_documents_df(spark, rows), 2)
    assert actual == brute_force(rows, 2)
    assert sum(not kept for *_, kept in actual) == 200


def test_groups_transitive_near_duplicates_and_handles_edge_cases(spark):
    words = generate_text("chain", 400).split()
    long_text = generate_text("long", 60_000)
    rows = [(100 - n, " ".join(words[8 * n : 8 * n + 100])) for n in range(30)]
    rows += [
        (200, long_text),
        (201, mutate_text(long_text, 1, 500).upper()),
        *EDGE_CASE_ROWS,
    ]
    assert get_duplicate_groups(
        with_clashing_columns(make_documents_df(spark, rows)), 5
    ) == brute_force(rows, 5)


@pytest.mark.parametrize("max_depth", [1, 16])
def test_finds_all_duplicates_in_and_around_dense_cluster(spark, max_depth):
    original = generate_text("crowd", 120)
    rows = [(n, mutate_text(original, n, 1 + n % 11)) for n in range(150)]
    rows += [(1000 + n, mutate_text(rows[n][1], -n, 5)) for n in range(0, 150, 7)]
    actual = get_duplicate_groups(
        make_documents_df(spark, rows), 2, leaf_size=24, max_depth=max_depth
    )
    assert actual == brute_force(rows, 2)


def test_templated_pages_just_below_threshold_scale_linearly(spark):
    def make_page(*parts):
        return " ".join([generate_text("template", 200), *parts])

    rows = [(n, make_page(generate_text(n, 30))) for n in range(400)]
    rows += [
        (400, make_page(generate_text(3, 20), generate_text("own", 10))),
        (401, generate_text("template", 100)),
    ]
    docs_df = make_documents_df(spark, rows)
    cluster_df = docs_df.selectExpr(
        "0L AS centre", "doc_id", "1L AS weight", f"{len(rows)}L AS load"
    )
    empty_components_df = docs_df.selectExpr("doc_id", "doc_id AS component").limit(0)
    tiles_df = crowds.build_cross_component_tiles(
        cluster_df,
        empty_components_df,
        shingles.compute_shingle_sets(docs_df, 2),
        0.8,
        leaf_size=20,
    )
    assignments = collect_sorted_rows(tiles_df.select("doc_id", "node"))
    assert len(assignments) < 2 * len(rows)
    assert {node for n, node in assignments if n == 3} & {
        node for n, node in assignments if n == 400
    }
    assert get_duplicate_groups(docs_df, 2, leaf_size=20) == brute_force(rows, 2)


def test_leaf_size_is_bounded_when_all_documents_share_a_passage(spark):
    rows = [
        (n, f"{generate_text('shared', 40)} {generate_text(n, 60)}") for n in range(600)
    ]
    signatures_df = materialize_as_table(
        shingles.compute_minhash_signatures(make_documents_df(spark, rows), 2)
    )
    forest = build_forest(signatures_df, 0.8, 0.9, leaf_size=50, max_depth=16)
    assert forest.crowds.isEmpty()
    assert (
        max(
            size
            for _, size in collect_sorted_rows(forest.leaves.groupBy("node").count())
        )
        <= 50
    )


def test_higher_recall_and_depth_require_more_trees():
    assert trees_for_recall(1, 0.99, 16) == 1
    assert trees_for_recall(0.8, 0.99, 1) == 3
    assert trees_for_recall(0.8, 0.9, 16) < trees_for_recall(0.8, 0.99, 16)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(1, "a b")] * 2 + [
        (2, "A  B"),
        (3, generate_text(3, 9)),
        (3, "x"),
        (4, None),
        (None, "a b"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df, find_near_duplicate_groups(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted_rows(deduplicated_df)] == [
        rows[6],
        rows[0],
        rows[3],
        rows[5],
    ]


def test_empty_input_returns_no_rows(spark):
    assert get_duplicate_groups(make_documents_df(spark, []), 5) == []

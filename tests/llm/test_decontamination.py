"""Tests for detecting benchmark questions and their variants. All questions and names are synthetic."""

import pytest

from logwake.llm import decontamination
from logwake.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    decontaminate,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.logs import make_df, sort_rows, collect_sorted_rows

QUESTION_TEMPLATE = (
    "{} walks {} {} to school with {} and then walks back home. "
    "{} goes {} {} further than {} does. How far did they walk together?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 3, "km", "Bob", "Ann", 2, "km", "Bob"
)
SHORT_QUESTION = "Which planet has the shortest year?"

# Case name -> (injected text, expected benchmark item IDs, whether slot values were replaced).
CASES = {
    "verbatim": (ORIGINAL_QUESTION, [1], False),
    "after a capital": (f"Exercise {ORIGINAL_QUESTION}", [1], False),
    "in capitals": (ORIGINAL_QUESTION.upper().replace(" ", "\n"), [1], False),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Li Wei", "twenty five", "ft", "Zoé", "Li Wei", "1,200.5", "ft", "Zoé"
        ),
        [1],
        True,
    ),
    "a name splits": (
        QUESTION_TEMPLATE.format("Eve", 7, "km", "Max", "Kim", 9, "km", "Max"),
        [],
        False,
    ),
    "names merge": (
        QUESTION_TEMPLATE.format("Eve", 7, "km", "Eve", "Eve", 9, "km", "Eve"),
        [],
        False,
    ),
    "units disagree": (
        QUESTION_TEMPLATE.format("Eve", 7, "kg", "Max", "Eve", 9, "hours", "Max"),
        [],
        False,
    ),
    "slots of other kinds": (
        QUESTION_TEMPLATE.format(4, "Eve", "fast", 5, 4, "Max", "fast", 5),
        [],
        False,
    ),
    "thirteen words": (" ".join(ORIGINAL_QUESTION.split()[1:14]), [1], False),
    "twelve words": (" ".join(ORIGINAL_QUESTION.split()[1:13]), [], False),
    "both items": (f"{SHORT_QUESTION} {ORIGINAL_QUESTION}", [1, 2], False),
    "most of a short item": (SHORT_QUESTION.replace("shortest", "longest"), [], False),
    "only numbers": ("5 kg 6 kg 7 kg 8 kg 9 kg", [], False),
    "too short an item": ("Is it true?", [], False),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(1, ORIGINAL_QUESTION)] * 2 + [
        (2, SHORT_QUESTION),
        (3, "1 m 2 m 3 m 4 m 5 m"),
        (4, "Is it true?"),
    ]
    return make_df(
        spark, [*items, (5, None), (None, "")], "item_id bigint, text string"
    )


@pytest.fixture(scope="module")
def report(spark, benchmark):
    texts = (
        f"{generate_text(name, 40)} {text} {generate_text(text, 40)}"
        for name, (text, *_) in CASES.items()
    )
    rows = collect_sorted_rows(
        build_contamination_report(
            make_documents_df(spark, enumerate(texts)), benchmark
        )
    )
    return dict(zip(CASES, rows, strict=True))


@pytest.mark.parametrize("name", CASES)
def test_reports_expected_matches_for_injected_question(report, name):
    _, item_ids, reparameterised = CASES[name]
    assert report[name][1:] == (bool(item_ids), item_ids, reparameterised)


def test_filters_rows_by_text_regardless_of_id_or_length(spark, benchmark):
    clean_rows = [
        *EDGE_CASE_ROWS,
        (1, ORIGINAL_QUESTION[:40]),
        (2, ORIGINAL_QUESTION[40:80]),
    ]
    contaminated_rows = [
        (None, ORIGINAL_QUESTION),
        (9007, ORIGINAL_QUESTION),
        (9007, ORIGINAL_QUESTION),
        (3, "word " * 1_000_000 + SHORT_QUESTION),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, clean_rows + contaminated_rows)
    )
    clean_df = decontaminate(docs_df, with_clashing_columns(benchmark))
    assert clean_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted_rows(clean_df)] == sort_rows(clean_rows)


@pytest.mark.parametrize("item_id", [1, None])
def test_checks_slots_separately_for_items_with_duplicate_ids(spark, item_id):
    variant = QUESTION_TEMPLATE.format("Uma", 8, "km", "Tom", "Uma", 6, "km", "Tom")
    items_df = make_df(
        spark,
        [(item_id, ORIGINAL_QUESTION), (item_id, variant)],
        "item_id bigint, text string",
    )
    assert decontaminate(
        make_documents_df(spark, [(1, CASES["other values"][0])]), items_df
    ).isEmpty()


def test_common_phrase_counts_towards_matches_without_generating_candidates(
    spark, monkeypatch
):
    phrase = "which of the following options best describes what happens to"
    texts = [f"{phrase} {generate_text(n, 4, 'bdfjqvwxz')}" for n in range(200)]
    items_df = make_df(spark, enumerate(texts[:100]), "item_id bigint, text string")
    docs_df = make_documents_df(
        spark, [*enumerate(texts[100:]), (None, texts[7]), (500, texts[9])]
    )

    hit_counts = []
    original_alignments = decontamination._alignments

    def count_and_align(hits_df):
        hit_counts.append(hits_df.count())
        return original_alignments(hits_df)

    monkeypatch.setattr(decontamination, "_alignments", count_and_align)
    matches_df = find_benchmark_matches(docs_df, items_df, min_share=1).drop(
        "text_key", "changed_slots"
    )
    assert collect_sorted_rows(matches_df) == sort_rows([(None, 7, 14), (500, 9, 14)])
    assert hit_counts[0] < 100


def test_slot_heavy_questions_match_with_substituted_values(spark):
    race_template = (
        "{} runs {} km in {} minutes. {} runs {} km in {} minutes. Who is faster?"
    )
    wage_template = (
        "{} earns ${} per hour. {} earns ${} per hour. Who earns more in {} hours?"
    )
    percent_template = "What is {}% of ${}?"
    table_template = "{} kg " * 9
    questions = [
        race_template.format("Ann", 5, 30, "Bob", 8, 50),
        wage_template.format("Ann", 15, "Bob", 12, 8),
    ]
    questions += [
        percent_template.format(15, 80),
        f"Compute {table_template.format(*range(9))}",
    ]
    variants = [
        race_template.format("Eve", 3, 20, "Max", 9, 70),
        wage_template.format("Eve", 21, "Max", 19, 6),
    ]
    variants += [
        percent_template.format(20, 45),
        f"Compute {table_template.format(*range(20, 29))}",
    ]
    clean_texts = [
        race_template.format("Eve", 3, 20, "Eve", 9, 70),
        table_template.format(*range(20, 29)),
    ]
    items_df = make_df(spark, enumerate(questions), "item_id bigint, text string")
    texts = (
        f"{generate_text(1, 20)} {text} {generate_text(2, 20)}"
        for text in variants + clean_texts
    )
    actual = collect_sorted_rows(
        build_contamination_report(make_documents_df(spark, enumerate(texts)), items_df)
    )
    assert actual[:4] == [(n, True, [n], True) for n in range(4)]
    assert actual[4:] == [(n, False, [], False) for n in (4, 5)]


def test_common_table_counts_towards_matches_without_generating_candidates(
    spark, monkeypatch
):
    def make_table_text(start):
        return " ".join(f"{start + n} kg" for n in range(9))

    item_rows = [
        (n, f"{generate_text(n, 1, 'bdfjqvwxz')} {make_table_text(n)}")
        for n in range(30)
    ]
    items_df = make_df(spark, item_rows, "item_id bigint, text string")
    rows = [(n, make_table_text(100 + n)) for n in range(30)]
    docs_df = make_documents_df(
        spark,
        [*rows, (500, f"{generate_text(7, 1, 'bdfjqvwxz')} {make_table_text(500)}")],
    )

    hit_counts = []
    original_alignments = decontamination._alignments

    def count_and_align(hits_df):
        hit_counts.append(hits_df.count())
        return original_alignments(hits_df)

    monkeypatch.setattr(decontamination, "_alignments", count_and_align)
    assert collect_sorted_rows(
        find_benchmark_matches(docs_df, items_df).drop("text_key")
    ) == [(500, 7, 19, 9)]
    assert hit_counts[0] < 100


def test_empty_inputs_produce_no_matches(spark, benchmark):
    assert (
        collect_sorted_rows(
            build_contamination_report(make_documents_df(spark, []), benchmark)
        )
        == []
    )
    assert (
        decontaminate(
            make_documents_df(spark, [(1, ORIGINAL_QUESTION)]), benchmark.limit(0)
        ).count()
        == 1
    )

"""Tests for language identification using synthetic languages and websites."""

import itertools

import pytest

from logwake.llm import language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.logs import make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
EXTRA_COLUMNS_DDL = ", lang string, source string"

# The two languages differ only by a letter substitution; SHARED_WORD is equally frequent in both.
ALPHABET_TRANSLATION = str.maketrans("abcde", "vwxyz")
SHARED_WORD = "hmm"


def generate_language_text(tag, seed, num_words=60):
    text = f"{generate_text(seed, num_words, 'abcde')} {SHARED_WORD} {SHARED_WORD}"
    return text if tag == "aa" else text.translate(ALPHABET_TRANSLATION)


def make_html_page(text, tag=None):
    return f"<html {f'lang={tag}' if tag else ''}><body><p>{text}</p></body></html>"


# Case name -> (URL, HTML, expected language or None if the page is rejected).
CASES = {
    "text against all else": (
        "http://www.one.example/",
        make_html_page(generate_language_text("zz", "x"), "aa"),
        "zz",
    ),
    "tag alone": (None, make_html_page(SHARED_WORD, "zz"), "zz"),
    "tag alone, mirrored": (None, make_html_page(SHARED_WORD, "aa"), "aa"),
    "host": ("http://www.one.example/", make_html_page(SHARED_WORD), "aa"),
    "host against its domain": (
        "http://other.one.example/",
        make_html_page(SHARED_WORD),
        "zz",
    ),
    "domain of an unseen host": (
        "http://new.one.example/",
        make_html_page(SHARED_WORD),
        "aa",
    ),
    "suffix of an unseen domain": (
        "http://new.test/",
        make_html_page(SHARED_WORD),
        "zz",
    ),
    "nothing to go by": ("http://new.invalid/", make_html_page(SHARED_WORD), None),
    "unknown script": (None, make_html_page(generate_text(1, 30, "абвгдежз")), None),
    "no letters": ("http://www.one.example/", make_html_page("12 + 34", "aa"), None),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    sites = [("www.one.example", "aa", range(120))]
    sites += [
        ("other.one.example", "zz", range(30)),
        ("two.test", "zz", range(30, 120)),
    ]
    rows = [
        (page_id, url, html) for page_id, (url, html, _) in enumerate(CASES.values())
    ]
    for host, tag, seeds in sites:
        rows += [
            (
                -1,
                f"https://{host}/",
                make_html_page(generate_language_text(tag, seed), tag),
            )
            for seed in seeds
        ]
    predictions_df = language.identify_languages(
        language.extract_page_evidence(make_df(spark, rows, PAGES_SCHEMA))
    )
    predictions_df = predictions_df.where("page_id >= 0").selectExpr(
        "page_id", "if(kept, language, NULL)"
    )
    return {
        name: row[1]
        for name, row in zip(CASES, collect_sorted_rows(predictions_df), strict=True)
    }


@pytest.mark.parametrize("name", CASES)
def test_predicts_language_from_text_tag_and_url_evidence(verdicts, name):
    assert verdicts[name] == CASES[name][2]


def test_extracts_language_tag_url_parts_and_visible_text(spark):
    rows = [
        (
            1,
            "HTTPS://u@Shop.Example.co.uk.:81/a.de",
            "<HTML xml:lang='EN-gb'><script><</script>Hi",
        ),
        (
            2,
            "//10.0.0.1/",
            '<meta http-equiv="Content-Language" content="fr"><!-- x -->a&nbsp;b',
        ),
        (3, "no address", None),
    ]
    evidence_df = language.extract_page_evidence(
        with_clashing_columns(make_df(spark, rows, PAGES_SCHEMA))
    )
    assert [
        (*row[1:5], (row[5] or "").split()) for row in collect_sorted_rows(evidence_df)
    ] == [
        ("en", "co.uk", "example.co.uk", "shop.example.co.uk", ["Hi"]),
        ("fr", None, None, "10.0.0.1", ["a", "b"]),
        (None, None, None, None, []),
    ]


def test_corrects_language_tags_and_drops_blank_documents(spark):
    rows = [
        (n, generate_language_text(tag, n), tag, None)
        for n, tag in enumerate(["aa", "zz"] * 20)
    ]
    edge_cases = [
        (-1, generate_language_text("zz", 1), "aa", "s"),
        (-2, generate_language_text("aa", 2, 60_000), None, None),
    ]
    edge_cases += [(None, generate_language_text("zz", 3), "", "s")] * 2 + [
        (*row, "aa", None) for row in EDGE_CASE_ROWS[:3]
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows + edge_cases, EXTRA_COLUMNS_DDL)
    )
    filtered_df = language.filter_by_language(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [
        (None, "zz"),
        (None, "zz"),
        (-2, "aa"),
        (-1, "zz"),
        *(row[::2] for row in rows),
    ]
    assert collect_sorted_rows(filtered_df.select("doc_id", "lang")) == expected
    assert language.filter_by_language(docs_df, accepted=["aa"]).count() == 21


def test_identifies_rare_languages_among_hundreds(spark):
    # Each synthetic language consists of a single list of generated words.
    tags = list(map("".join, itertools.product("abcdefghijklmnopq", repeat=2)))
    rows = [
        (n, generate_text(tag, 60), tag, None)
        for n, tag in enumerate(tags + tags[:-20])
    ]
    untagged_row = (-1, generate_text(tags[-1], 40), None, None)
    filtered_df = language.filter_by_language(
        make_documents_df(spark, [*rows, untagged_row], EXTRA_COLUMNS_DDL)
    )
    assert collect_sorted_rows(filtered_df.select("doc_id", "lang")) == [
        (-1, tags[-1]),
        *(row[::2] for row in rows),
    ]


@pytest.mark.parametrize("rows", [[], [(*row, None, None) for row in EDGE_CASE_ROWS]])
def test_rejects_only_blank_texts_when_no_language_is_declared(spark, rows):
    predictions_df = language.identify_languages(
        language.extract_document_evidence(
            make_documents_df(spark, rows, EXTRA_COLUMNS_DDL)
        )
    )
    expected = sorted(("und", bool(words_of(text))) for _, text, *_ in rows)
    assert collect_sorted_rows(predictions_df.select("language", "kept")) == expected

"""Tests for license detection on a synthetic file tree with fictional copyright holders."""

import pytest

from logwake.llm.license_templates import TEMPLATES
from logwake.llm.licenses import detect_file_licenses, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.logs import collect_sorted_rows

MIT = TEMPLATES[0].text.replace(", ", ",\n")
GPL_HEADER = """/* Copyright 2020 Nobody Ltd. All rights reserved.
 *
 * Widget is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public Licence as published
 * by the Free Software Foundation; either version 2 of the Licence.
 */
int main(void) { return 0; }"""

# Path -> (file text, expected license, file the license is inherited from or None).
REPO_FILE_CASES = {
    "repo/LICENSE.md": (f"Copyright 2021 Nobody\n\n{MIT}", "MIT", None),
    "repo/a/b/c/deep.py": ("pass", "MIT", "repo/LICENSE.md"),
    "repo/a/own.c": (GPL_HEADER, "GPL-2.0", None),
    "repo/a/sibling.c": (None, "MIT", "repo/LICENSE.md"),
    "repo/lib/COPYING": ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", None),
    "./repo//lib\\x/near.txt": ("", "CC-BY-NC-4.0", "repo/lib/COPYING"),
    "repo/library/license.py": ("import os", "MIT", "repo/LICENSE.md"),
    "repo/vendor/LICENSE": ("Licensed under the Nobody License", "unknown", None),
    "repo/vendor/blob.c": ("x", "unknown", "repo/vendor/LICENSE"),
    "repo2/essay.txt": (
        "She got her driving license while she studied at MIT.",
        None,
        None,
    ),
    "repo2/tag.rs": (
        "// SPDX-License-Identifier: Apache-2.0\nfn main() {}",
        "Apache-2.0",
        None,
    ),
    "repo2/end.txt": (
        f"{generate_text(1, 60_000)}\nAll rights reserved.",
        "all-rights-reserved",
        None,
    ),
}


@pytest.fixture(scope="module")
def findings(spark):
    rows = [
        (n, text, path) for n, (path, (text, *_)) in enumerate(REPO_FILE_CASES.items())
    ]
    licenses_df = scan_licenses(
        with_clashing_columns(make_documents_df(spark, rows, ", path string"))
    )
    licenses_df = licenses_df.select("path", "license", "inherited", "declared_in")
    return {row[0]: row[1:] for row in collect_sorted_rows(licenses_df)}


@pytest.mark.parametrize("path", REPO_FILE_CASES)
def test_file_uses_own_license_or_inherits_from_nearest_directory(findings, path):
    _, expected, inherited_from = REPO_FILE_CASES[path]
    assert findings[path] == (
        expected,
        bool(inherited_from),
        inherited_from or (expected and path),
    )


def test_each_template_is_its_own_best_match(spark):
    rows = [(n, template.text, None) for n, template in enumerate(TEMPLATES)]
    actual = collect_sorted_rows(
        detect_file_licenses(make_documents_df(spark, rows, ", path string"))
    )
    assert [row[2] for row in actual] == [template.license for template in TEMPLATES]
    assert [row[4] for row in actual] == pytest.approx([1] * len(TEMPLATES), abs=1e-5)


def test_root_license_applies_to_all_rows_with_non_null_path(spark):
    rows = [(*row, "dir/file") for row in EDGE_CASE_ROWS] + [
        (1, "x", None),
        (2, "x", ""),
    ]
    licenses_df = scan_licenses(
        make_documents_df(spark, rows + [(3, MIT, "LICENSE")] * 2, ", path string")
    )
    assert collect_sorted_rows(licenses_df.groupBy("license").count()) == [
        (None, 1),
        ("MIT", len(rows) + 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            scan_licenses(make_documents_df(spark, [], ", path string"))
        )
        == []
    )

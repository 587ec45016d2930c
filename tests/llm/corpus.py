"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.logs import make_df

# Null, empty and blank text, unusual whitespace, null and duplicate IDs, and exact duplicate rows.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "Word"),
    (9005, "\nword\n"),
    (
        9006,
        "École\xa0de \x1c\x00 \N{GRINNING FACE} <|endoftext|> e\N{COMBINING ACUTE ACCENT} ΟΔΟΣ",
    ),
    (None, "a row that has no id at all"),
    (None, "a row that has no id at all"),
    (9007, "a row that is there twice"),
    (9007, "a row that is there twice"),
    (-(2**63), "the smallest id\nthe smallest id"),
    (2**63 - 1, "THE SMALLEST ID"),
]

# Column names that the operators use internally.
CLASHING_NAMES = (
    *(
        "key",
        "line",
        "row",
        "rank",
        "kept",
        "count",
        "words",
        "start",
        "size",
        "node",
        "offset",
    ),
    *(
        "text_key",
        "n_words",
        "N_LINES",
        "component",
        "window",
        "stratum",
        "vote",
        "declared",
    ),
    *("language", "license", "directory", "message", "part", "a.b", "odd `name`"),
)


def generate_text(
    seed: object, num_words: int, alphabet: str = "abcdefghilmnoprstu"
) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, matching the operators' tokenization."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return (text or "").encode().lower().decode()


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    return make_df(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})

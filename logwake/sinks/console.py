"""Human-readable console output."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

DEFAULT_ROW_LIMIT = 20


def print_rows(
    title: str,
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int = DEFAULT_ROW_LIMIT,
) -> None:
    """Print a title and the first ``limit`` rows in sort order, without truncating values."""
    print(title)
    df.orderBy(*order_by).show(limit, truncate=False)


def print_all(title: str, df: DataFrame, width: int = 20) -> None:
    """Print a title and all rows, fetching one partition at a time to the driver."""
    string_df = df.select(*(df[name].cast("string") for name in df.columns))
    print(title)
    for row in itertools.chain([df.columns], string_df.toLocalIterator()):
        print(" ".join(str(cell).ljust(width) for cell in row).rstrip())

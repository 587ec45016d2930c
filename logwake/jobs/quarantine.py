"""Quarantine lines that the reports drop or that lack a valid timestamp."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, count_if, isnotnull, isnull

from logwake.analyses.quality import with_rejection_reason
from logwake.sinks import Table, open_store

QUARANTINE = Table(
    "quarantine",
    "line_id bigint, log_file string, reason string, value string",
    key=("line_id",),
)


class ValidationResult(NamedTuple):
    """Accepted and rejected line counts, and the contents of the quarantine table."""

    accepted: int
    rejected: int
    quarantined: DataFrame


def quarantine_lines(lines: DataFrame, target: str) -> ValidationResult:
    """Overwrite the quarantine table with the rejected lines, collecting counts in the same pass."""
    store = open_store(lines.sparkSession, target, QUARANTINE)
    observation = Observation()
    classified_lines = with_rejection_reason(lines).observe(
        observation,
        count_if(isnull("reason")).alias("accepted"),
        count("reason").alias("rejected"),
    )
    store.overwrite(classified_lines.where(isnotnull("reason")))
    result = ValidationResult(**observation.get, quarantined=store.read())
    print(f"Lines accepted: {result.accepted}, rejected: {result.rejected}")
    return result

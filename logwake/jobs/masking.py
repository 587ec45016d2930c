"""Export log files for external analysts, with PII masked and the lines still parseable."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    substring_index,
    when,
    xxhash64,
)

from logwake.functions.addresses import mask_ip
from logwake.functions.urls import extract_path, path_to_route
from logwake.operators.parsing import parse_requests
from logwake.storage import Folder, materialize_as_table


class MaskedCopy(NamedTuple):
    """An export's output path, written and withheld line counts, and masked lines with their IDs."""

    path: str
    written: int
    withheld: int
    lines: DataFrame


def mask_lines(lines: DataFrame) -> DataFrame:
    """Return valid lines with the IP masked, the account removed and the URL replaced by its route.

    Unparseable timestamps are redacted because they may contain fields from another line.
    """
    requests = parse_requests(
        lines.withColumn("ending", substring_index("value", " ", -3))
    )
    route = path_to_route(extract_path("url"))
    fields = (
        mask_ip(col("ip")),
        lit("- -"),
        when(isnull("event_time"), "[-]").otherwise(col("timestamp")),
        concat(lit('"'), "method"),
        when(extract_path("url") == "", "-").otherwise(route),
        "ending",
    )
    return requests.select(
        "line_id", "log_file", concat_ws(" ", *fields).alias("value")
    )


def export_masked_logs(lines: DataFrame, target: str) -> MaskedCopy:
    """Write the masked lines as text, partitioned by log file, with part files in line order.

    The output path includes a content hash. A rerun finds the existing export and skips the write,
    while changed logs produce a new export alongside the one that analysts may be reading.
    """
    masked = materialize_as_table(mask_lines(lines))
    written_count, digest = masked.agg(
        count("*"), F.hex(bit_xor(xxhash64("*")))
    ).first()
    folder = Folder(lines.sparkSession, target)
    prefix = f"masked_logs-{digest or 0}-"
    names = folder.entry_names(".") if folder.exists() else []
    completed_exports = [
        n for n in names if n.startswith(prefix) and folder.exists(f"{n}/_SUCCESS")
    ]
    path = f"{target.rstrip('/')}/{min(completed_exports, default=prefix + uuid.uuid4().hex[:8])}"
    if not completed_exports:
        # Range partitioning preserves line order while spreading a large file across many tasks.
        sort_columns = ["log_file", "line_id"]
        sorted_lines = masked.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        sorted_lines.drop("line_id").write.partitionBy("log_file").text(path)
    result = MaskedCopy(path, written_count, lines.count() - written_count, masked)
    print(f"Lines written: {result.written}, withheld: {result.withheld}, in {path}")
    return result

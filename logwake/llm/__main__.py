"""Run one corpus operator with its production settings, and store the result as Parquet."""

import argparse

from logwake.llm import queries
from logwake.session import build_session

JOBS = {
    "languages": queries.identified_languages,
    "quality": queries.quality_verdicts,
    "sample": queries.importance_sample,
    "lines": queries.lines_removed,
    "passages": queries.passages_removed,
    "near-duplicates": queries.near_duplicate_components,
    "contamination": queries.benchmark_contamination,
    "perspectives": queries.chat_perspectives,
    "packing": queries.packed_pieces,
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="python -m logwake.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="a folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    with build_session(f"logwake {arguments.job}") as spark:
        JOBS[arguments.job](spark, arguments.data_dir).write.parquet(arguments.output)

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage's output is materialized, so losing an executor does not recompute earlier stages. All
but the last preserve the document schema. Usage: ``python corpus_pipeline.py DATA_DIR TARGET``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from logwake.llm import (
    decontamination,
    language,
    line_dedup,
    near_dedup,
    packing,
    queries,
)
from logwake.session import build_session
from logwake.storage import materialize_and_release_shuffles


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language, dropping documents where detection is uncertain."""
    return language.filter_by_language(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document, then drop blank documents."""
    deduplicated = line_dedup.remove_repeated_lines(docs, with_counts=False)
    non_blank = deduplicated.where(col("text").rlike(r"\S"))
    return non_blank.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% overlap of five-word shingles)."""
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.find_near_duplicate_groups(docs)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different values."""
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.decontaminate(docs, benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token ids a position in a sequence."""
    encoder = queries.load_corpus_encoder(spark)
    return packing.pack_documents(
        docs, encoder, queries.END_OF_DOCUMENT, queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="new folder for the sequences")
    arguments = parser.parse_args()
    pieces = run(build_session("corpus-pipeline"), arguments.data_dir)
    packing.assemble_sequences(pieces).write.parquet(arguments.target)

"""Queries that run each operator with production settings on the corpus tables in a data directory.

Queries return digests of the texts and token ids that the operators produce. Where a result can be
expressed in DuckDB, the reference SQL follows the query, and the tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, crc32, lit, regexp_replace, sha2, trim

from logwake.llm import (
    decontamination,
    language,
    line_dedup,
    near_dedup,
    packing,
    perspectives,
    quality_rules,
    resampling,
    substring_dedup,
)
from logwake.llm.tokens import Encoder, resolve_tokenizer_path
from logwake.operators.joins import materialize_lookup
from logwake.sources.tables import table_path

CHAT_TOKENIZER = "byte_bpe_50k.json"
CORPUS_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def load_corpus_encoder(spark: SparkSession) -> Encoder:
    """Load the pre-training tokenizer, which drops whitespace."""
    return Encoder(spark, resolve_tokenizer_path(CORPUS_TOKENIZER), by_word=True)


def load_chat_encoder(spark: SparkSession) -> Encoder:
    """Load the chat tokenizer, which preserves all bytes and attaches a space to the next word."""
    path = resolve_tokenizer_path(CHAT_TOKENIZER)
    return Encoder(spark, path, by_word=True, keeps_spaces=True, plain_specials=True)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-speaker examples for every conversation, with token ids and loss masks."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return perspectives.build_per_speaker_examples(turns, load_chat_encoder(spark))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and quality filter results, calibrated per language."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = quality_rules.evaluate_quality(docs, labels)
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


_WORDS_SQL = r"""
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

BASE_QUALITY_COUNTS_SQL = rf"""
    WITH docs AS ({_WORDS_SQL}),
    places AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
    windows AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
        FROM places WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
    repeated AS (
        SELECT doc_id, place FROM windows WHERE run IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step)
        GROUP BY doc_id),
    lines AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS n
        FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM docs)
        WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(lines.n, 0) AS n_dup_lines, coalesce(covered.n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM docs LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, verbatim or with substituted values."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.build_contamination_report(docs, items)


VERBATIM_CONTAMINATION_SQL = """
    SELECT doc_id,
           EXISTS (FROM benchmark WHERE contains(documents.text, benchmark.text)) AS contaminated
    FROM documents
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.tokenize_into_pieces(
        docs, load_corpus_encoder(spark), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    digests = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(digests, docs.count(), SEQUENCE_TOKENS)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return counts and text digests."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return substring_dedup.remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


PASSAGES_REMOVED_SQL = f"""
    WITH docs AS ({_WORDS_SQL}),
    places AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
    windows AS (
        SELECT *, if(count(*) OVER w = 50, string_agg(word, ' ') OVER w, NULL) AS passage
        FROM places
        WINDOW w AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
    judged AS (
        SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS seen
        FROM windows),
    staying AS (
        SELECT doc_id, place, word FROM judged
        QUALIFY NOT bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)),
    kept AS (
        SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
        FROM staying GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
           sha256(coalesce(rest, '')) AS kept_sha256
    FROM docs LEFT JOIN kept USING (doc_id)
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with word-bigram Jaccard similarity of 0.8 or more."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = near_dedup.find_near_duplicate_groups(docs, shingle_words=2)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


_LOWERED_SQL = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
    WITH RECURSIVE docs AS (
        SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT doc_id, unnest(words[:-2]) || ' ' || unnest(words[2:]) AS shingle FROM docs
        WHERE len(words) > 1
        UNION SELECT doc_id, words[1] FROM docs WHERE len(words) = 1),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id AS source, b.doc_id AS target FROM sized a JOIN sized b USING (shingle)
        WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM docs
        UNION SELECT doc_id, target FROM reach JOIN links ON other = source),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id)
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
           min(other) = doc_id AS kept
    FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page using a single shared model."""
    docs = language.extract_document_evidence(
        read_corpus_table(spark, data_dir, "documents")
    )
    pages = language.extract_page_evidence(read_corpus_table(spark, data_dir, "pages"))
    evidence = docs.drop("text_key").unionByName(pages, allowMissingColumns=True)
    output_columns = (
        "host",
        "declared",
        "text_language",
        "language",
        "confidence",
        "kept",
    )
    return language.identify_languages(evidence).select(
        "doc_id", "page_id", *output_columns
    )


def lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines seen in earlier documents, and return counts and text digests."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return line_dedup.remove_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


LINES_REMOVED_SQL = rf"""
    WITH docs AS (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines,
               string_split({_LOWERED_SQL}, chr(10)) AS lowered
        FROM documents),
    keyed AS (
        SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place,
               regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')
                   AS key
        FROM docs),
    judged AS (
        SELECT *, length(key) >= 10 AND min(doc_id) OVER (PARTITION BY key) < doc_id AS dropped
        FROM keyed)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
               AS kept_sha256
    FROM judged GROUP BY doc_id
"""


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus, using documents labelled good and non-toxic as the target distribution.

    The sampling fraction is the fraction of labels that are good. If there are no labels, all
    documents with at least one word are selected.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    target_ids = (
        labels.where("quality = 1 AND NOT toxic <=> 1").select("doc_id").distinct()
    )
    target = docs.join(materialize_lookup(target_ids), "doc_id", "left_semi")
    good_fraction = labels.agg(coalesce(avg("quality"), lit(1.0))).first()[0]
    return resampling.resample(docs, target, k=round(good_fraction * docs.count()))

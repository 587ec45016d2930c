"""URL template inference from request paths.

A segment is variable if many paths differ only in that segment. Numbers are first normalized to
``:id``. Variable segments then become ``*`` and keep their file extension, as in ``/static/*.css``.
Replacing one segment can reveal another as variable, so the process repeats until it converges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    map_from_entries,
    md5,
    posexplode,
    regexp_extract,
    split,
    struct,
    transform,
    xxhash64,
)

from logwake.functions.measures import is_error, argmax, sum_if
from logwake.functions.urls import extract_path, path_to_route
from logwake.operators.joins import materialize_lookup
from logwake.storage import materialize, materialize_as_table

# A segment is variable once it has this many distinct values in otherwise identical paths.
MIN_VARIANTS = 8

# A successful top-level section with at least this share of sibling requests is not wildcarded.
_SECTION_SHARE = 0.01


def infer_url_templates(
    requests: DataFrame, min_variants: int = MIN_VARIANTS
) -> DataFrame:
    """Return each template's path, request and error counts and its most requested path."""
    paths = materialize(
        requests.groupBy(extract_path("url").alias("path")).agg(
            count("*").alias("requests"),
            count_if(is_error()).alias("errors"),
            F.max(col("code").between(200, 399)).alias("works"),
        )
    )
    return (
        with_template(paths, min_variants)
        .groupBy("template")
        .agg(
            count("*").alias("paths"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            argmax("path", "requests").alias("example_path"),
        )
    )


def with_template(paths: DataFrame, min_variants: int = MIN_VARIANTS) -> DataFrame:
    """Add a ``template`` to rows of ``path``, ``requests`` and ``works`` (ever succeeded).

    Successful paths are compared only with each other, so scanner probes cannot turn a real page
    into a wildcard. The rest are compared with all paths, so a broken link gets the same template
    as its successful siblings.
    """
    labelled = paths.withColumn("template", path_to_route("path"))
    while True:
        templates = labelled.groupBy("template", "works").agg(
            F.sum("requests").alias("requests")
        )
        changes = materialize_as_table(
            _find_mergeable_templates(templates, min_variants)
        )
        if changes.isEmpty():
            return labelled
        labelled = materialize(
            labelled.join(changes, ["template", "works"], "left")
            .withColumn("template", coalesce("folded", "template"))
            .drop("folded")
        )


def _find_mergeable_templates(templates: DataFrame, min_variants: int) -> DataFrame:
    """Return templates with a literal in a variable segment, and the wildcarded form ``folded``."""
    segments = split("template", "/")
    segment = col("segment")
    position = col("place")
    wildcard = concat(lit("*"), regexp_extract(segment, r".(\.[A-Za-z0-9]{1,5})\z", 1))

    # A segment's context hash is the template hash with that segment XORed out, which keeps the
    # cost linear in path depth.
    segment_hashes = transform(segments, lambda text, index: xxhash64(text, index))
    template_hash = aggregate(
        segment_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    context_hash = col("whole").bitwiseXOR(xxhash64(segment, position))
    context_keys = ["surroundings", "place", "wildcard"]
    exploded_segments = materialize(
        templates.withColumn("whole", template_hash)
        .select(
            md5("template").alias("owner"),
            "works",
            "requests",
            "whole",
            posexplode(segments).alias("place", "segment"),
        )
        .where(~segment.isin("", ":id"))
        .withColumns({"surroundings": context_hash, "wildcard": wildcard})
    )

    is_successful = col("works")
    is_literal = segment != col("wildcard")

    def is_variable(condition: Column) -> Column:
        has_wildcard = F.max(condition & ~is_literal) & (position > 0)
        return (count_if(condition) >= min_variants) | has_wildcard

    contexts = exploded_segments.groupBy(*context_keys).agg(
        is_variable(lit(True)).alias("varies"),
        is_variable(is_successful).alias("varies_in_use"),
        sum_if(is_successful, "requests").alias("all_requests"),
    )
    is_section = (position == 1) & (
        col("requests") >= col("all_requests") * _SECTION_SHARE
    )
    edits = (
        exploded_segments.join(
            materialize_lookup(contexts.where("varies")), context_keys
        )
        .where(is_literal & (~is_successful | (col("varies_in_use") & ~is_section)))
        .groupBy("owner", "works")
        .agg(
            map_from_entries(collect_list(struct(position, "wildcard"))).alias("edits")
        )
    )
    updated_segments = transform(
        segments, lambda text, index: coalesce(col("edits")[index], text)
    )
    return (
        templates.withColumn("owner", md5("template"))
        .join(edits, ["owner", "works"])
        .select("template", "works", array_join(updated_segments, "/").alias("folded"))
    )

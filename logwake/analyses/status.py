"""Request counts per HTTP status code, with labels and shares.

Status codes have three digits, so every DataFrame of counts here has at most 1,000 rows. This
makes unpartitioned windows and broadcast joins safe regardless of log size.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    desc,
    lit,
    raise_error,
    row_number,
    zeroifnull,
)

from logwake.functions.measures import rounded_share, sum_or_zero

MAX_CODES = 1000

# Standard labels for the status report, and the fallback label for all other codes.
STATUS_LABELS = {
    200: "Succès de la requête",
    301: "Redirection",
    403: "Accès refusé",
    404: "Ressource non trouvée",
    500: "Erreur interne du serveur",
}
DEFAULT_LABEL = "Autre code"


def create_label_table(
    spark: SparkSession, labels: Mapping[int, str] = STATUS_LABELS
) -> DataFrame:
    """Create a lookup table of labels with ``code`` and ``description`` columns."""
    literals = (lit(value) for pair in labels.items() for value in pair)
    label_map = create_map(*literals).cast("map<int,string>")
    return spark.tvf.explode(label_map).toDF("code", "description")


def total_requests(requests: DataFrame) -> DataFrame:
    """Return a single row with the total number of ``requests``."""
    return requests.agg(count("*").alias("requests"))


def count_by_status(requests: DataFrame) -> DataFrame:
    """Count requests per status ``code`` in a batch or streaming DataFrame."""
    return requests.groupBy("code").count()


def as_non_nullable_counts(counts: DataFrame) -> DataFrame:
    """Make ``code`` and ``count`` non-nullable for consumers that require that schema."""
    code = coalesce("code", raise_error("A count has no code."), lit(0))
    return counts.select(
        code.cast("int").alias("code"), zeroifnull("count").alias("count")
    )


def with_label(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``description`` from a lookup table with unique codes; unmatched codes get null."""
    valid_labels = labels.where(col("code").between(0, MAX_CODES - 1))
    lookup = valid_labels.select(
        col("code").try_cast("int").alias("code"), "description"
    )
    return counts.join(broadcast(lookup), "code", "left")


def with_default_label(
    labelled_counts: DataFrame, default: str = DEFAULT_LABEL
) -> DataFrame:
    """Fill null ``description`` values with the default label."""
    return labelled_counts.withColumn(
        "description", coalesce("description", lit(default))
    )


def with_share(counts: DataFrame) -> DataFrame:
    """Add ``frequence``, each code's fraction of all requests rounded to four decimal places."""
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("frequence", rounded_share(col("count"), total))


def status_ranking_order() -> list[Column]:
    """Return the report's sort order: count descending, then code ascending."""
    return [desc("count"), asc("code")]


def with_row_number(counts: DataFrame) -> DataFrame:
    """Add ``position``, a 1-based row number in the report's sort order."""
    return counts.withColumn(
        "position", row_number().over(Window.orderBy(*status_ranking_order()))
    )


def build_report_from_counts(
    counts: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Build a status report from counts per code, using the standard labels by default."""
    if labels is None:
        labels = create_label_table(counts.sparkSession)
    return with_share(with_default_label(with_label(counts, labels)))


def build_status_report(
    requests: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Return ``code``, ``count``, ``description`` and ``frequence`` for each observed status."""
    return build_report_from_counts(count_by_status(requests), labels)


def combine_counts(history: DataFrame, live: DataFrame) -> DataFrame:
    """Merge historical and live counts per code, adding their sum and its share of the total."""
    unioned = history.withColumnRenamed("count", "history_count").unionByName(
        live.withColumnRenamed("count", "live_count"), allowMissingColumns=True
    )
    combined = unioned.groupBy("code").agg(
        sum_or_zero("history_count").alias("history_count"),
        sum_or_zero("live_count").alias("live_count"),
    )
    return with_share(
        combined.withColumn("count", col("history_count") + col("live_count"))
    )

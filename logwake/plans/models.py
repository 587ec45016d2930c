"""Machine learning plans, tested on held-out data and synthetic cases instead of reference SQL."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from logwake.models import (
    anomalies,
    bots,
    forecast,
    recommendations,
    segments,
    templates,
)
from logwake.plans.inputs import read_log_requests
from logwake.sources.tables import read_table

# Forecast and recommendation models are trained only on traffic before this date.
TRAINING_CUTOFF = datetime.date(2025, 11, 3)

# Verdicts (labels) on or after this date are held out as the bot classifier's test set.
VERDICT_CUTOFF = datetime.date(2025, 11, 17)


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each IP is a bot."""
    labels_df = read_table(spark, data_dir, "ip_verdicts")
    return bots.score_bots(
        read_log_requests(spark, data_dir), labels_df, VERDICT_CUTOFF
    )


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IPs into five behavioural segments."""
    return segments.segment_clients(read_log_requests(spark, data_dir))


def unusual_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all IPs by their highest hourly anomaly score."""
    return anomalies.rank_anomalous_clients(read_log_requests(spark, data_dir))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly traffic for the week after the training cutoff."""
    return forecast.traffic_forecast(
        read_log_requests(spark, data_dir), TRAINING_CUTOFF
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen products that each IP is likely to view next."""
    return recommendations.recommend_products(
        read_log_requests(spark, data_dir), TRAINING_CUTOFF
    )


def url_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer URL templates from the log, detecting both text and numeric variable segments."""
    return templates.infer_url_templates(read_log_requests(spark, data_dir))

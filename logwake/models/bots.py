"""Bot detection trained on manually labelled IP addresses."""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, isnotnull, lit, struct, when

from logwake.models.behaviour import extract_behaviour_features, weighted_sum
from logwake.storage import materialize

# Score assigned to every address when there are no training labels.
DEFAULT_BOT_SCORE = 0.5

# Round scores for reproducibility: further digits depend on task completion order.
_SCORE_DECIMALS = 6


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest non-null verdict per address: ``ip``, ``reviewed_on`` and ``is_bot``."""
    latest = F.max(struct("reviewed_on", "verdict_id", "is_bot")).alias("latest")
    latest_by_ip = verdicts.where(isnotnull("is_bot")).groupBy("ip").agg(latest)
    return latest_by_ip.select("ip", "latest.reviewed_on", "latest.is_bot")


def score_bots(
    requests: DataFrame, verdicts: DataFrame, test_from: datetime.date
) -> DataFrame:
    """Compute a ``bot_score`` from 0 to 1 per address by logistic regression on its behaviour.

    Verdicts on or after ``test_from`` are held out: their addresses get the ``role`` "test", and
    their labels are excluded from training. Unless the training labels contain both classes, all
    addresses get the same score.
    """
    features = extract_behaviour_features(requests, ["ip"])
    feature_cols = features.drop("ip").columns
    is_train = col("reviewed_on") < lit(test_from)
    clients = materialize(
        features.join(get_latest_verdicts(verdicts), "ip", "left").select(
            "ip",
            when(is_train, "train")
            .when(~is_train, "test")
            .otherwise("unlabelled")
            .alias("role"),
            when(is_train, col("is_bot").cast("double")).alias("label"),
            *feature_cols,
        )
    )
    training = clients.where(isnotnull("label"))
    bot_rate = training.agg(avg("label")).first()[0]
    if bot_rate in (None, 0.0, 1.0):
        fallback_score = DEFAULT_BOT_SCORE if bot_rate is None else bot_rate
        return clients.select("ip", "role", lit(fallback_score).alias("bot_score"))

    # The labels are noisy, so regularise the model to avoid overitting to incorrect verdicts.
    examples = training.select(
        "label", array_to_vector(array(*feature_cols)).alias("features")
    )
    model = LogisticRegression(regParam=0.02, maxIter=50, tol=1e-5).fit(examples)

    # Score from the coefficients to avoid shipping the model, which references its session, to tasks.
    log_odds = weighted_sum(feature_cols, model.coefficients, model.intercept)
    score = F.round(1 / (1 + exp(-log_odds)), _SCORE_DECIMALS)
    return clients.select("ip", "role", score.alias("bot_score"))

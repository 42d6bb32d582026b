"""Jobs that train models on historical claim lines and score later ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, ln

from claimsieve.functions.values import service_form
from claimsieve.operators.learning import MedianEffectsRegressor, VotingClassifier
from claimsieve.operators.reshape import prevent_inlining
from claimsieve.plans.loading import START_OF_2025
from claimsieve.sources.inputs import read_claims
from claimsieve.sources.schemas import BATCH_KEY

# member_id distinguishes visits that share a missing or placeholder claim number.
VISIT_KEY = (*BATCH_KEY, "claim_number", "member_id")


def _train_test_split(
    lines: DataFrame, train_until: datetime
) -> tuple[DataFrame, DataFrame]:
    is_training = col("loaded_at") < lit(train_until)
    return lines.filter(is_training), lines.filter(~is_training)


def impute_place_of_service(
    spark: SparkSession, source: str, train_until: datetime = START_OF_2025
) -> DataFrame:
    """Predict the place of service of every line loaded at or after ``train_until``, to impute missing values.

    The model learns each service's typical place from earlier lines. A claim has a single place of service, so all
    its services vote on the prediction. A scored line's actual place is never used as input.
    """
    lines = read_claims(spark, source).withColumn(
        "service", service_form("service_code")
    )
    train_lines, test_lines = _train_test_split(lines, train_until)
    model = VotingClassifier.fit(train_lines, "service", "place_of_service")
    return model.predict(test_lines, VISIT_KEY, "predicted_place").selectExpr(
        "record_id", "place_of_service as actual_place", "predicted_place"
    )


def expected_allowed_amount(
    spark: SparkSession,
    source: str,
    train_until: datetime = START_OF_2025,
    outlier_factor: float = 5,
) -> DataFrame:
    """Predict the allowed amount of later lines and flag outliers beyond ``outlier_factor`` in either direction.

    The prediction is the service's typical price multiplied by the health plan's price level.
    """
    lines = read_claims(spark, source).withColumn(
        "service", service_form("service_code")
    )
    priced_lines = lines.withColumn("allowed", prevent_inlining(col("allowed"))).filter(
        "allowed > 0"
    )
    train_lines, test_lines = _train_test_split(priced_lines, train_until)
    log_prices = train_lines.withColumn("log_price", ln("allowed"))
    model = MedianEffectsRegressor.fit(
        log_prices, ["service", "health_plan"], "log_price"
    )
    return model.predict(test_lines, "log_price").selectExpr(
        "record_id",
        "allowed",
        "exp(log_price) as expected",
        f"nvl(allowed > expected * {outlier_factor} or allowed < expected / {outlier_factor}, false) as is_outlier",
    )

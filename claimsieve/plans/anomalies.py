"""Detect batches that deviate from their health plan's baseline in ways that no test reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, coalesce, col, expr, percentile_approx, when

from claimsieve.functions.verdicts import exceeds_threshold
from claimsieve.operators.checks import Check, NullCheck, PredicateCheck
from claimsieve.operators.joins import join_lookup
from claimsieve.operators.ordering import with_row_number
from claimsieve.operators.reshape import union_all
from claimsieve.operators.validation import validate
from claimsieve.plans import standard
from claimsieve.plans.history import PLAN_TEST, read_current_summaries
from claimsieve.session import materialize
from claimsieve.sources.inputs import read_claims
from claimsieve.sources.logs import Logs
from claimsieve.sources.schemas import BATCH_KEY

# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349

# Approximate quartiles have a relative rank error of at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 500

# Lower bound on the spread, so that very large batches are not flagged for negligible rate differences.
MIN_SPREAD = 0.005

# Errors are highly correlated within a claim, so sampling variance assumes clusters of about this many lines.
LINES_PER_CLAIM = 4

_ERROR_RATE_SQL = "error_count / total_count"


def build_profile_rate_checks() -> list[Check]:
    """Return always-passing checks that measure null rates and status rates in the same scan as the tests."""
    null_rate_checks = [
        NullCheck(
            name=standard.PROFILE_PREFIX + column, columns=[column], threshold=100
        )
        for column in standard.PROFILED_COLUMNS
    ]
    status_rate_checks = [
        PredicateCheck(
            name=name, fails=col("claim_status").isin(*statuses), threshold=100
        )
        for name, statuses in (
            ("Denied_Share", standard.DENIED),
            ("Reversed_Share", standard.REVERSED),
        )
    ]
    return [*null_rate_checks, *status_rate_checks]


def fit_baseline_rates(results_df: DataFrame) -> DataFrame:
    """Estimate ``normal_rate`` and ``spread`` per plan and signal from quartiles, which are robust to outliers."""
    return (
        results_df.filter("total_count > 0 and error_count between 0 and total_count")
        .groupBy(*PLAN_TEST)
        .agg(
            percentile_approx(
                expr(_ERROR_RATE_SQL), [0.25, 0.5, 0.75], QUARTILE_ACCURACY
            ).alias("quartiles")
        )
        .withColumn("spread", expr("quartiles[2] - quartiles[0]") / IQR_PER_STDDEV)
        .selectExpr(*PLAN_TEST, "quartiles[1] as normal_rate", "spread")
    )


def score_batches(results_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Return each batch's ``anomaly_score``, strongest ``signal`` and ``passes_all_tests`` flag.

    Each deviation is a robust z-score, scaled by the plan's spread combined with the sampling variance for the
    batch size. The score is the L2 norm of the deviations. Failed tests are already reported and are excluded.
    """
    inverse_sample_size = f"({LINES_PER_CLAIM} / total_count)"
    sampling_variance = f"greatest(normal_rate * (1 - normal_rate), {inverse_sample_size}) * {inverse_sample_size}"
    deviation = expr(
        f"abs(rate - normal_rate) / sqrt(pow(greatest(spread, {MIN_SPREAD}), 2) + {sampling_variance})"
    )
    return (
        join_lookup(results_df, baseline_df, PLAN_TEST, "inner")
        .withColumn("rate", expr(_ERROR_RATE_SQL))
        .withColumn("deviation", when(~exceeds_threshold(), deviation))
        .groupBy(*BATCH_KEY, "total_count")
        .agg(
            bool_and(~exceeds_threshold()).alias("passes_all_tests"),
            expr("round(sqrt(sum(deviation * deviation)), 4) as anomaly_score"),
            expr("max(struct(deviation, test_name, rate, normal_rate)) as signal"),
        )
    )


def anomalous_batches(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    alert_score: float = 4,
) -> DataFrame:
    """Rank each plan's batches by anomaly score, excluding signals from failed tests.

    The signals are error rates, null rates and status rates, and the baseline is fitted on the plan's historical
    and current batches. Batches that pass every test would otherwise go unnoticed, so they are ranked
    separately. ``main_signal`` is the rate with the largest deviation, and ``is_unusual`` is true when its
    z-score is at least ``alert_score``.
    """
    checks = [*standard.standard_tests(spark, source), *build_profile_rate_checks()]
    current_df = materialize(validate(read_claims(spark, source), checks))
    summaries_df = read_current_summaries(Logs(spark, output_dir, source))
    history_df = summaries_df.withColumn(
        "error_count", coalesce("error_count", "null_count")
    )

    scored_df = score_batches(
        current_df, fit_baseline_rates(union_all([current_df, history_df]))
    )
    scored_df = scored_df.withColumn("descending", -col("anomaly_score"))
    ranked_df = with_row_number(
        scored_df,
        ["health_plan", "passes_all_tests"],
        ["descending", "process_id"],
        "anomaly_rank",
    )
    return ranked_df.selectExpr(
        *BATCH_KEY,
        "total_count",
        "passes_all_tests",
        "anomaly_rank",
        "anomaly_score",
        f"signal.deviation >= {alert_score} as is_unusual",
        "signal.test_name as main_signal",
        "100 * signal.rate as signal_percentage",
        "100 * signal.normal_rate as normal_percentage",
    )

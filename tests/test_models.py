"""Evaluate trained models on held-out claim lines and batches."""

import random
from datetime import datetime, timezone
from math import log
from statistics import mean, median

from claimsieve.crosscheck import prepend_shared_definitions
from claimsieve.operators import sketches
from claimsieve.operators.learning import MedianEffectsRegressor
from claimsieve.plans import anomalies, models
from tests.support import (
    VALID_CODES,
    to_multiset,
    line,
    query,
    to_records,
    write_tables,
)

TRAINING_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)
TRAINING_LINES_SQL = "FROM lines WHERE loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'"


def query_scalar(data_dir, sql):
    return query(data_dir, prepend_shared_definitions(sql))[0][0].as_py()


def test_place_of_service_model_outperforms_mode_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    mode_place = query_scalar(
        data_dir, f"SELECT mode(place_of_service) {TRAINING_LINES_SQL}"
    )
    labeled_rows = (
        models.impute_place_of_service(spark, data_dir)
        .filter("actual_place is not null")
        .collect()
    )
    accuracy = mean(row.predicted_place == row.actual_place for row in labeled_rows)
    assert (
        accuracy >= mean(row.actual_place == mode_place for row in labeled_rows) + 0.4
    )


def test_allowed_amount_model_outperforms_median_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    median_amount = query_scalar(
        data_dir, f"SELECT median(allowed::DOUBLE) {TRAINING_LINES_SQL} AND allowed > 0"
    )
    rows = models.expected_allowed_amount(spark, data_dir).collect()
    error = median(abs(log(row.expected / float(row.allowed))) for row in rows)
    assert (
        error
        <= median(abs(log(median_amount / float(row.allowed))) for row in rows) / 4
    )
    assert all(
        row.is_outlier
        == (not row.expected / 5 <= float(row.allowed) <= row.expected * 5)
        for row in rows
    )


def test_unseen_and_null_features_are_scored_without_target_leakage(spark, tmp_path):
    unseen = {
        "loaded_at": TRAINING_CUTOFF,
        "health_plan": "New",
        "primary_diag_code": None,
        "place_of_service": "99",
    }
    scoring_lines = [
        line(service_code=code, allowed_amount="1000", **unseen)
        for code in (None, "00000", "00000")
    ]
    data_dir = write_tables(tmp_path, claim_lines=[line(), *scoring_lines])
    assert to_multiset(models.impute_place_of_service(spark, data_dir)) == {
        (1, "99", "11"): 3
    }
    assert to_multiset(models.expected_allowed_amount(spark, data_dir)) == {
        (1, 1000, 80.0, True): 3
    }


def test_place_of_service_is_predicted_by_vote_across_claim_lines(spark, tmp_path):
    training_lines = [line(), line(service_code="X-RAY", place_of_service="22")]
    scoring_lines = [
        line(loaded_at=TRAINING_CUTOFF, service_code=code)
        for code in ("X-RAY", "X-RAY", "99213")
    ]
    scoring_lines.append(
        line(loaded_at=TRAINING_CUTOFF, record_id=2, claim_number=None)
    )
    scored_df = models.impute_place_of_service(
        spark, write_tables(tmp_path, claim_lines=training_lines + scoring_lines)
    )
    assert to_multiset(scored_df) == {(1, "11", "22"): 3, (2, "11", "11"): 1}


def test_predictions_are_null_without_training_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, claim_lines=[line(loaded_at=TRAINING_CUTOFF)])
    assert to_multiset(models.impute_place_of_service(spark, data_dir)) == {
        (1, "11", None): 1
    }
    assert to_multiset(models.expected_allowed_amount(spark, data_dir)) == {
        (1, 80, None, False): 1
    }


def test_passing_batch_that_deviates_from_plan_baseline_ranks_first(spark, tmp_path):
    rng = random.Random(0)

    def make_batch(plan, process_id, member_null_rate=0.02, **overrides):
        members = (
            None if rng.random() < member_null_rate else "M1" for _ in range(100)
        )
        return [
            line(health_plan=plan, process_id=process_id, member_id=member, **overrides)
            for member in members
        ]

    lines = [
        row
        for i in range(12)
        for row in make_batch("Tidy", f"P{i}") + make_batch("Lax", f"P{i}", 0.4)
    ]
    lines += make_batch("Tidy", "odd", 0.4) + make_batch(
        "Tidy", "failing", service_code="00000"
    )
    lines += make_batch("Tidy", "odd and failing", service_code="00000", paid_date=None)
    ranked_df = anomalies.anomalous_batches(
        spark, write_tables(tmp_path, claim_lines=lines, **VALID_CODES)
    )

    anomalies_df = ranked_df.filter("is_unusual").select(
        "process_id", "passes_all_tests", "anomaly_rank", "main_signal"
    )
    assert set(to_multiset(anomalies_df)) == {
        ("odd", True, 1, "ColumnProfile_member_id"),
        ("odd and failing", False, 1, "ColumnProfile_paid_date"),
    }
    passing_rows = to_records(
        ranked_df.filter("health_plan = 'Tidy' and passes_all_tests")
    )
    assert sorted(row["anomaly_rank"] for row in passing_rows) == list(range(1, 14))


def test_feature_combinations_are_counted_once_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sketches, "FAN_IN", 1)
    df = spark.range(0, 60, numPartitions=6).selectExpr(
        "least(id, 2) as service", "10D * least(id, 2) as price"
    )
    assert MedianEffectsRegressor.fit(df, ["service"], "price").baseline == 10

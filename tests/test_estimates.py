"""Estimates and samples must stay within their stated error bounds relative to the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from math import sqrt
from statistics import mean

import pytest

from claimsieve.crosscheck import prepend_shared_definitions
from claimsieve.operators import sketches
from claimsieve.plans import estimates, failures
from tests.support import (
    VALID_CODES,
    to_multiset,
    line,
    query,
    to_records,
    write_tables,
)


@pytest.fixture(params=["sample tables", "odd rows"])
def data_dir(request, data_root, odd_data):
    return str(data_root / "sf0.1") if request.param == "sample tables" else odd_data


@pytest.fixture(autouse=True)
def merge_sketches_in_several_groups(monkeypatch):
    monkeypatch.setattr(sketches, "FAN_IN", 1)


def query_exact_results(data_dir, sql, key_length):
    rows = (
        tuple(row.values())
        for row in query(data_dir, prepend_shared_definitions(sql)).to_pylist()
    )
    return {row[:key_length]: row[key_length:] for row in rows}


def is_count_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (exact or not estimate)


def test_column_profile(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """SELECT health_plan, column_name, count(*), count(*) - count(cell), count(DISTINCT cell)
        FROM cells GROUP BY ALL""",
        2,
    )
    for row in estimates.approx_column_profile(spark, data_dir).collect():
        total, nulls, distinct = expected.pop((row.health_plan, row.column_name))
        assert (row.total_count, row.null_count) == (total, nulls)
        assert is_count_within_tolerance(row.distinct_estimate, distinct)
    assert not expected


def test_distinct_rollup(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """SELECT health_plan, load_month, count(DISTINCT (health_plan, process_id)), count(*),
            count(DISTINCT (health_plan, member_id)) FILTER (member_id IS NOT NULL),
            count(DISTINCT (health_plan, claim_number)) FILTER (claim_number IS NOT NULL)
        FROM (
            SELECT *,
                date_trunc('month', min(loaded_at) OVER (PARTITION BY health_plan, process_id))::DATE AS load_month
            FROM claim_lines
        )
        GROUP BY ROLLUP (health_plan, load_month)""",
        2,
    )
    for row in estimates.approx_distinct_rollup(spark, data_dir).collect():
        batches, lines, members, claims = expected.pop(
            (row.health_plan, row.load_month)
        )
        assert (row.batch_count, row.line_count) == (batches, lines)
        assert is_count_within_tolerance(
            row.member_estimate, members
        ) and is_count_within_tolerance(row.claim_estimate, claims)
    assert not expected


def test_amount_quantiles(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """SELECT health_plan, name, list(amount ORDER BY amount) FROM (
            SELECT health_plan, unnest(['service_paid_amount', 'allowed_amount', 'submitted_amount']) AS name,
                unnest([paid, allowed, submitted]) AS amount
            FROM lines
        ) WHERE amount IS NOT NULL GROUP BY ALL""",
        2,
    )
    rows = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(expected)
    for row in rows:
        (amounts,) = expected[row.health_plan, row.column_name]
        min_rank = bisect_left(amounts, row.amount) + 1
        max_rank = bisect_right(amounts, row.amount)
        target_rank = row.percentile * len(amounts) / 100
        tolerance = len(amounts) / 1000 + 1
        assert row.value_count == len(amounts)
        assert (
            min_rank <= max_rank
            and min_rank <= target_rank + tolerance
            and max_rank >= target_rank - tolerance
        )


def test_quantiles_preserve_precision_and_skip_columns_without_values(spark, tmp_path):
    lines = [
        line(
            service_paid_amount="99999999999999.9999",
            allowed_amount=None,
            submitted_amount="N/A",
        )
    ]
    quantiles_df = estimates.approx_amount_quantiles(
        spark, write_tables(tmp_path, claim_lines=lines)
    )
    assert to_multiset(quantiles_df.select("amount")) == {
        (Decimal("99999999999999.9999"),): 5
    }


def test_dominant_values(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """SELECT name, text, count(*), (SELECT count(*) FROM claim_lines)
        FROM (UNPIVOT claim_lines ON member_id, claim_number, service_code, primary_diag_code INTO NAME name VALUE text)
        GROUP BY name, text""",
        2,
    )
    for row in estimates.approx_dominant_values(spark, data_dir).collect():
        count, total = expected.pop((row.column_name, row.value_text))
        assert row.total_count == total
        assert (
            count >= 0.004 * total and abs(row.count_estimate - count) <= 0.001 * total
        )
    assert all(count < 0.005 * total for count, total in expected.values())


def test_sampled_error_rates(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """SELECT health_plan, test_name, sum(total_count)::BIGINT, sum(error_count) / sum(total_count)
        FROM results WHERE is_line_test AND total_count > 0 GROUP BY ALL""",
        2,
    )
    for row in estimates.sampled_error_rates(spark, data_dir).collect():
        total, error_rate = expected.pop((row.health_plan, row.test_name))
        assert row.total_count == total
        assert (
            row.sample_count == total
            if total <= 5000
            else 4500 <= row.sample_count <= 5500
        )
        tolerance = (
            1e-9
            if total <= 5000
            else 500 * sqrt(error_rate * (1 - error_rate) / 5000) + 0.1
        )
        assert abs(row.estimated_percentage - 100 * error_rate) <= tolerance
    assert not expected


def test_empty_tables_return_only_zero_grand_total(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    for job in (
        estimates.approx_column_profile,
        estimates.approx_amount_quantiles,
        estimates.approx_dominant_values,
    ):
        assert not job(spark, data_dir).collect()
    assert to_multiset(estimates.approx_distinct_rollup(spark, data_dir)) == {
        ("all", None, None, 0, 0, 0, 0): 1
    }


def test_duplicate_lines_are_sampled_independently(spark, tmp_path):
    data_dir = write_tables(tmp_path, claim_lines=[line()] * 3000, **VALID_CODES)
    assert (
        400
        <= estimates.sampled_error_rates(spark, data_dir, lines_per_plan=500)
        .first()
        .sample_count
        <= 600
    )


def test_failure_sampling_is_unbiased_and_deterministic(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """SELECT health_plan, process_id, test_name, list_sort(list(DISTINCT record_id))
        FROM failures JOIN results USING (health_plan, process_id, test_name)
        WHERE result_status = 'FAIL' GROUP BY ALL""",
        3,
    )
    examples_df = failures.sample_failure_examples(spark, data_dir)
    sampled_ids = defaultdict(dict)
    relative_ranks = []
    for row in to_records(examples_df):
        key = (row["health_plan"], row["process_id"], row["test_name"])
        (candidates,) = expected[key]
        sampled_ids[key][row["draw"]] = row["record_id"]
        assert row["failing_records"] == len(candidates)
        relative_ranks.append(
            (candidates.index(row["record_id"]) + 0.5) / len(candidates)
        )
    for key, (candidates,) in expected.items():
        assert sorted(sampled_ids[key]) == list(range(1, min(5, len(candidates)) + 1))
        assert len(set(sampled_ids[key].values())) == len(sampled_ids[key])
    assert 0.43 < mean(relative_ranks) < 0.57
    assert to_multiset(
        failures.sample_failure_examples(spark, data_dir)
    ) == to_multiset(examples_df)

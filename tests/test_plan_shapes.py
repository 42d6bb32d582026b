"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pyarrow.parquet as pq
import pytest

from claimsieve import profile, validate
from claimsieve.operators import joins
from claimsieve.plans import (
    batch_checks,
    codes,
    estimates,
    integrity,
    loading,
    profiles,
    runs,
    standard,
)
from claimsieve.sources.inputs import read_claims, read_table
from claimsieve.sources.schemas import BATCH_SCHEMA
from tests.support import (
    VALID_CODES,
    add_file,
    create_arrow_table,
    to_multiset,
    make_worklist_entry,
    line,
    settings,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_claim_scans(plan):
    return re.findall(
        r"claim_lines\.parquet\]\n(?:PushedFilters: .*\n)?ReadSchema: struct<(.*)>",
        plan,
    )


def test_line_checks_share_one_scan_and_one_aggregation_shuffle(
    spark, odd_data, plan_of
):
    plan = plan_of(
        validate(
            read_claims(spark, odd_data), standard.build_line_checks(spark, odd_data)
        )
    )
    (read_schema,) = find_claim_scans(plan)
    assert "remark" not in read_schema and "claim_number" not in read_schema
    assert len(re.findall(r"hashpartitioning\(health_plan", plan)) == 1
    assert plan.count("RLIKE") == 3
    assert not re.search("Cartesian|NestedLoop|Window|Python", plan)


def test_standard_checks_use_three_scans(spark, odd_data, plan_of):
    assert len(find_claim_scans(plan_of(runs.failed_verdicts(spark, odd_data)))) == 3


@pytest.mark.usefixtures("as_on_a_cluster")
def test_worklist_too_large_to_broadcast_uses_prefilter_and_sort_merge_join(
    spark, odd_data, plan_of
):
    lines_df = read_claims(spark, odd_data)
    worklist_df = read_table(spark, odd_data, "worklist")
    for df in (
        validate(lines_df, standard.build_null_checks(), worklist_df),
        profile(lines_df, standard.PROFILED_COLUMNS, worklist_df),
    ):
        assert re.findall(r"(\w+Join) LeftSemi", plan_of(df)) == [
            "SortMergeJoin",
            "BroadcastHashJoin",
        ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "job", [integrity.cross_batch_duplicates, integrity.unmatched_reversals]
)
def test_cross_batch_checks_use_one_scan_without_materializing(
    spark, odd_data, plan_of, job
):
    plan = plan_of(job(spark, odd_data))
    assert len(find_claim_scans(plan)) == 1 and "scratch" not in plan


def test_small_worklist_is_pushed_down_as_scan_filters(
    spark, odd_data, plan_of, monkeypatch
):
    lines_df = read_claims(spark, odd_data)
    batches_df = spark.createDataFrame(
        [("OrvelaVT", "P1"), ("Plan 'Q'", "P2"), ("OrvelaVT", None)], BATCH_SCHEMA
    )
    expected = to_multiset(validate(lines_df, standard.build_null_checks(), batches_df))

    monkeypatch.setattr(joins, "MIN_BYTES_FOR_PUSHDOWN", 0)
    results_df = validate(lines_df, standard.build_null_checks(), batches_df)
    assert "In(process_id, [P1,P2])" in plan_of(results_df)
    assert to_multiset(results_df) == expected
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", 2)
    assert (
        to_multiset(validate(lines_df, standard.build_null_checks(), batches_df))
        == expected
    )


def test_run_prunes_partitions_outside_worklist(spark, tmp_path):
    for name, rows in {
        "worklist": [make_worklist_entry(1, "P1")],
        **VALID_CODES,
    }.items():
        add_file(tmp_path, name, rows)
    lines = create_arrow_table("claim_lines", [line(), line(process_id="P2")])
    pq.write_to_dataset(
        lines, tmp_path / "claim_lines.parquet", partition_cols=["process_id"]
    )
    # Corrupted on purpose: reading this file would fail the run.
    (pruned_file,) = (tmp_path / "claim_lines.parquet" / "process_id=P2").iterdir()
    pruned_file.write_text("not Parquet")

    outcomes_df = runs.run_worklist(spark, str(tmp_path))
    assert to_multiset(outcomes_df) == {
        (1, "PlanA", "P1", 1, 10, 0, "SUCCESS", "SUCCESS"): 1
    }


def test_profiling_uses_one_scan(spark, odd_data, plan_of):
    assert (
        len(find_claim_scans(plan_of(profiles.profile_all_columns(spark, odd_data))))
        == 1
    )


def test_gap_check_avoids_sorts_and_windows(spark, odd_data, plan_of):
    assert not re.search(
        "Window|Sort", plan_of(batch_checks.missing_claim_lines_check(spark, odd_data))
    )


def test_custom_sql_is_planned_as_equi_joins(spark, odd_data, plan_of):
    # One scan computes the totals and the batch list; each table reference in the SQL adds at most one scan.
    for job, read_count in (
        (batch_checks.custom_query_check, 1),
        (batch_checks.cross_table_rule_checks, 8),
    ):
        plan = plan_of(job(spark, odd_data))
        assert (
            not re.search("Cartesian|NestedLoop", plan)
            and 0 < len(find_claim_scans(plan)) <= 1 + read_count
        )


def test_batch_filters_are_pushed_down(spark, odd_data, plan_of):
    plan = plan_of(loading.staged_claims(spark, odd_data, "OrvelaVT", "P1"))
    assert "EqualTo(health_plan,OrvelaVT)" in plan and "EqualTo(process_id,P1)" in plan


def test_sampling_preserves_column_pruning(spark, odd_data, plan_of):
    check_schema, count_schema = find_claim_scans(
        plan_of(estimates.sampled_error_rates(spark, odd_data))
    )
    assert "remark" not in check_schema and count_schema == "health_plan:string"


def test_top_k_limit_is_applied_before_shuffle(spark, odd_data, plan_of):
    assert "Partial" in plan_of(codes.top_unknown_codes(spark, odd_data))

"""Tests for reports against hand-calculated results on small datasets, including ties and boundary cases."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from claimsieve import Logs
from claimsieve.plans import (
    batch_checks,
    declared,
    failures,
    history,
    integrity,
    profiles,
)
from tests.support import (
    VALID_CODES,
    to_multiset,
    make_worklist_entry,
    line,
    write_tables,
)

PLACE_TEST = "PlaceofService_BillType_NullCheck"
SERVICE_TEST = "ServiceCode_Lookup_Check"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a job on the given tables and returns its sorted rows without `health_plan`."""

    def run_job(job, tables, **job_kwargs):
        result_df = job(
            spark, write_tables(tmp_path / "in", **VALID_CODES, **tables), **job_kwargs
        )
        return sorted(
            to_multiset(result_df.drop("health_plan")).elements(),
            key=lambda row: [(v is None, v) for v in row],
        )

    return run_job


def utc_timestamp(month, day=1, hour=0):
    return datetime(2024, month, day, hour, tzinfo=timezone.utc)


def result(process_id, test_name="T", **overrides):
    return {
        **make_worklist_entry(0, process_id),
        "model_name": "claims_source",
        "test_name": test_name,
        "total_count": 10,
        **overrides,
    }


def make_run_log_row(process_id, start_time, profiling_status="SUCCESS"):
    statuses = {"profiling_status": profiling_status, "validation_status": "SUCCESS"}
    return {
        **make_worklist_entry(0, process_id),
        "run_start_time": start_time,
        "run_end_time": start_time,
        **statuses,
    }


def make_rule(rule_id, kind, threshold=25, **fields):
    return {
        "rule_id": rule_id,
        "test_category": f"{kind}_check",
        "threshold": threshold,
        **fields,
    }


AMOUNT_RULE = {
    "match_column": "claim_status",
    "check_column": "allowed_amount",
    "check_value": 80,
}
DECLARED_RULE_TABLES = {
    "declared_rules": [
        make_rule(
            1, "column_null", column_list=" member_id , bill_type", test_name="Same"
        ),
        make_rule(
            2,
            "column_null",
            Decimal("24.99"),
            column_list="member_id",
            test_name="Same",
        ),
        make_rule(3, "column_null", column_list="member_id", health_plan="Other"),
        make_rule(
            4,
            "conditional_value",
            match_values=["PAID", None],
            check_operator=">=",
            **AMOUNT_RULE,
        ),
        make_rule(
            5,
            "reference_table",
            column_list="service_code",
            lookup_table="service_codes",
        ),
        make_rule(
            6, "client_specific", column_list="claim_number", health_plan="PlanA"
        ),
        make_rule(
            7,
            "client_specific",
            column_list="claim_number,claim_line",
            health_plan="PlanA",
        ),
        make_rule(10, "unknown", None),
        make_rule(11, "column_null", None, column_list="nope"),
        make_rule(12, "reference_table", column_list="dos_from", lookup_table="nope"),
        make_rule(13, "reference_table", column_list="member_id", lookup_table="nope"),
        make_rule(14, "client_specific", column_list="member_id"),
        make_rule(
            15,
            "conditional_value",
            match_values=[None],
            check_operator="~",
            **AMOUNT_RULE,
        ),
        make_rule(
            16,
            "conditional_value",
            match_values=["P"],
            check_operator="~",
            **AMOUNT_RULE,
        ),
    ],
    "claim_lines": [
        line(record_id=1, member_id=None, service_code=" 99213-25"),
        line(record_id=2, allowed_amount="79.9999", service_code="99214"),
        line(record_id=3, claim_line=None, claim_status="paid", service_code=None),
        line(record_id=4, claim_line=None, allowed_amount="$81"),
    ],
    "worklist": [make_worklist_entry(1, "P1")],
}


def test_rule_guard_reports_first_validation_error_per_rule(run):
    error_codes = [
        "bad_category",
        "no_threshold",
        "bad_column",
        "bad_lookup",
        "no_plan",
        "no_values",
        "bad_condition",
    ]
    expected = [(None, True)] * 7 + [(error_code, False) for error_code in error_codes]
    assert [
        row[2:] for row in run(declared.declared_rule_guard, DECLARED_RULE_TABLES)
    ] == expected


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            declared.declared_null_checks,
            [(1, "P1", 4, 1, 25, "PASS"), (2, "P1", 4, 1, 25, "FAIL")],
        ),
        (declared.declared_conditional_checks, [(4, "P1", 4, 2, 50, "FAIL")]),
        (declared.declared_lookup_checks, [(5, "P1", 4, 1, 25, "PASS")]),
        (
            declared.declared_duplicate_checks,
            [(6, "P1", 4, 1, 25, "PASS"), (7, "P1", 4, 2, 50, "FAIL")],
        ),
    ],
)
def test_declared_rules_fail_only_above_their_threshold(run, job, expected):
    assert run(job, DECLARED_RULE_TABLES) == expected


def test_declared_rules_with_same_name_are_logged_separately(spark, run, tmp_path):
    run(
        declared.log_declared_rules,
        DECLARED_RULE_TABLES,
        output_dir=str(tmp_path / "out"),
    )
    logs = Logs(spark, str(tmp_path / "out"))
    expected_counts = {
        "Same_1": 1,
        "Same_2": 1,
        "Rule_4": 2,
        "Rule_5": 1,
        "Rule_6": 1,
        "Rule_7": 2,
    }
    assert to_multiset(
        logs.summary_log.read()["test_name", "error_count"]
    ) == dict.fromkeys(expected_counts.items(), 1)
    details_df = logs.failure_detail.read().filter("model_name = 'declared_rules'")
    assert sorted(details_df["test_name", "record_id"].collect()) == [
        ("Rule_4", 1),
        ("Rule_4", 4),
        ("Same_2", 1),
    ]


def test_coverage_date_range_is_inclusive(run):
    member = {"member_id": "M1", "health_plan": "PlanA"}
    enrollment_spans = [
        {"enrolled_from": date(2024, 3, 2), "enrolled_to": date(2024, 3, 4)},
        {"enrolled_from": date(2024, 3, 6)},
    ]
    lines = [line(dos_from=date(2024, 3, day)) for day in (1, 2, 4, 5, 6, 31)]
    lines += [line(dos_from=None), line(member_id="M2")]
    tables = {
        "claim_lines": lines,
        "member_roster": [member | span for span in enrollment_spans],
    }
    assert run(batch_checks.member_coverage_check, tables) == [
        ("P1", 6, 8, 2, 25, "FAIL")
    ]


def test_case_insensitive_validation_ignores_trailing_but_not_leading_spaces(run):
    lines = [
        line(claim_status=status, primary_diag_code=code, secondary_diag_code="?")
        for status, code in (("denied ", "e11.9 "), (" DENIED", " E11.9"))
    ]
    results_by_test = {
        row[1]: row[3:]
        for row in run(batch_checks.validate_ignoring_case, {"claim_lines": lines})
    }
    assert results_by_test.pop("DeniedClaims_ZeroPaidAmount_Check") == (
        0,
        1,
        "PASS",
        "FAIL",
    )
    assert results_by_test.pop("DX1_DX2_Lookup_Check") == (2, 1, "FAIL", "FAIL")
    assert list(results_by_test.values()) == [(0, 0, "PASS", "PASS")] * 3


def test_scorecard_uses_worst_result_and_latest_run_month(run):
    outcomes = [
        ("P1", "PASS", 9),
        ("P1", "FAIL", 2),
        ("P2", "PASS", 1),
        ("P3", "FAIL", 5),
    ]
    summary = [
        result(process_id, result_status=status, error_count=error_count)
        for process_id, status, error_count in outcomes
    ]
    summary.append(
        result("P2", result_status="FAIL", error_count=7, model_name="claims_source_v1")
    )
    runs = [
        make_run_log_row("P1", utc_timestamp(1)),
        make_run_log_row("P1", utc_timestamp(2)),
        make_run_log_row("P2", utc_timestamp(2, 29, 23)),
    ]
    assert run(
        history.monthly_scorecard, {"summary_log": summary, "run_log": runs}
    ) == [
        (date(2024, 2, 1), "T", 2, 1, 20, 3, 15.0),
        (None, "T", 1, 1, 10, 5, 50.0),
    ]


def test_failure_streaks_require_three_batches_and_break_ties_by_process_id(run):
    statuses = dict(
        zip("abcdefghij", "FAIL FAIL FAIL PASS FAIL FAIL PASS FAIL FAIL FAIL".split())
    )
    summary = [
        result(process_id, result_status=status)
        for process_id, status in [*statuses.items(), ("b", "PASS")]
    ]
    runs = [
        make_run_log_row(process_id, utc_timestamp(1 + i // 2))
        for i, process_id in enumerate(statuses)
    ]
    assert run(
        history.failure_streak_alerts, {"summary_log": summary, "run_log": runs}
    ) == [
        ("T", "a", "c", utc_timestamp(1), utc_timestamp(2), 3, False),
        ("T", "h", "j", utc_timestamp(4), utc_timestamp(5), 3, True),
    ]


def test_suggested_threshold_is_90th_percentile(run):
    percentages_by_test = {
        "ten": range(1, 11),
        "tied": [1, 1, 1, 4, 4],
        "too few": [1, 2, 3, 4],
    }
    summary = [
        result(f"P{i}", test_name, error_percentage=percentage, threshold_percentage=5)
        for test_name, percentages in percentages_by_test.items()
        for i, percentage in enumerate(percentages)
    ]
    summary += [
        result("empty", "too few", error_percentage=0, total_count=0),
        result("P0", "ten", error_percentage=0),
    ]
    assert run(history.suggest_thresholds, {"summary_log": summary}) == [
        ("ten", 10, 9, 1, 5),
        ("tied", 5, 4, 0, 5),
    ]


def test_incomplete_runs_checks_latest_run_of_closed_batches(run, tmp_path):
    rule_file = tmp_path / "rules.toml"
    rule_file.write_text('standard_tests = false\nprofiled_columns = ["a", "b"]')
    tables = {
        "worklist": [
            *(make_worklist_entry(i, f"P{i}") | {"is_active": 0} for i in range(5)),
            make_worklist_entry(9, "P4"),
        ],
        "summary_log": [
            result(f"P{batch_number}", f"ColumnProfile_{column}")
            for batch_number, column in zip("003", "aba")
        ],
        "run_log": [
            *(
                make_run_log_row(process_id, utc_timestamp(2))
                for process_id in ("P0", "P2", "P3")
            ),
            *(
                make_run_log_row(process_id, utc_timestamp(month), "FAIL")
                for process_id, month in (("P0", 1), ("P2", 3))
            ),
        ],
    }
    assert run(history.incomplete_runs, tables, rule_file=str(rule_file)) == [
        ("P1", "no_run", None, 2, "ColumnProfile_a,ColumnProfile_b"),
        (
            "P2",
            "profiling_failed",
            utc_timestamp(3),
            2,
            "ColumnProfile_a,ColumnProfile_b",
        ),
        ("P3", "missing_results", utc_timestamp(2), 1, "ColumnProfile_b"),
    ]


def test_drift_equal_to_tolerance_is_not_flagged(run):
    lines = [
        line(
            process_id=process_id,
            member_id=None if i < null_count else "M1",
            loaded_at=utc_timestamp(month),
        )
        for process_id, month, null_count in (("z", 1, 0), ("a", 2, 1), ("b", 2, 2))
        for i in range(20)
    ]
    assert run(
        profiles.profile_drift, {"claim_lines": lines}, columns=["member_id"]
    ) == [
        ("a", "member_id", 5.0, 0.0, False),
        ("b", "member_id", 10.0, 2.5, True),
        ("z", "member_id", 0.0, None, False),
    ]


def test_amount_profile_sorts_numerically_and_uses_lower_median(run):
    raw_amounts = ["9", "$1,000", "-4", "", "N/A", None]
    lines = [
        line(service_paid_amount=amount, allowed_amount=None) for amount in raw_amounts
    ]
    assert run(profiles.amount_profile, {"claim_lines": lines}) == [
        ("allowed_amount", 0, 0, 0, None, None, None, None, None),
        ("service_paid_amount", 4, 1, 1, -4, 1000, 0, 1005, 251.25),
        ("submitted_amount", 6, 0, 0, 100, 100, 100, 600, 100.0),
    ]


def test_failure_overlap_is_jaccard_index(run):
    lines = [
        line(place_of_service=place_of_service, service_code=code)
        for place_of_service in (None, "11", "11")
        for code in ("?", "99213")
    ]
    assert run(failures.failure_overlap, {"claim_lines": lines}) == [
        (PLACE_TEST, SERVICE_TEST, 2, 3, 1, 0.25)
    ]


def test_logged_record_still_fails_if_any_of_its_lines_fails(run):
    record_codes = [(1, "?"), (1, "99213"), (2, "99213"), (4, "?")]
    lines = [
        line(record_id=record_id, service_code=code) for record_id, code in record_codes
    ]
    details = [
        result("P1", SERVICE_TEST, record_id=record_id) for record_id in (1, 1, 2, 3, 5)
    ]
    tables = {
        "claim_lines": [*lines, line(record_id=3, process_id="P2")],
        "failure_detail": details,
    }
    assert run(failures.failure_detail_changes, tables) == [
        ("P1", SERVICE_TEST, 4, 1, 1, 2, 1)
    ]


def test_suggested_rules_require_min_matches_and_error_rate_within_threshold(run):
    amounts_by_status = {"DENIED": ["0"] * 19 + ["5", "N/A"], "PAID": ["5"] * 19}
    lines = [
        line(claim_status=status, service_paid_amount=amount)
        for status, amounts in amounts_by_status.items()
        for amount in amounts
    ]
    assert run(
        failures.suggest_conditional_rules, {"claim_lines": lines}, min_matches=20
    ) == [
        ("claim_status", "DENIED", "service_paid_amount", "!= 0", 20, 1),
        ("claim_status", "DENIED", "service_paid_amount", "> 0", 20, 1),
    ]


def test_cross_batch_duplicates_require_match_in_another_batch(run):
    lines = [
        line(process_id=process_id, loaded_at=utc_timestamp(month))
        for process_id, month in (("c", 1), ("c", 1), ("a", 2), ("b", 2))
    ]
    lines += [line(claim_number="C2")] * 2 + [
        line(claim_number=None, process_id=process_id) for process_id in "ab"
    ]
    lines.append(line(process_id="d", service_paid_amount="80"))
    expected = [
        ("C1", "1", date(2024, 3, 1), date(2024, 3, 9), "80.00", 3, 4, "c", "b")
    ]
    assert run(integrity.cross_batch_duplicates, {"claim_lines": lines}) == expected


def test_reversals_match_payments_across_batches_by_numeric_value(run):
    reversals = [(2, "-80"), (2, "-80"), (3, "-$80.0"), (4, "-79"), (5, "80")]
    lines = [
        line(
            record_id=record_id,
            process_id="P2",
            claim_line="01",
            claim_status="R",
            service_paid_amount=amount,
        )
        for record_id, amount in reversals
    ]
    lines += [
        line(),
        line(claim_number="C2"),
        *(lines[0] | {"claim_number": claim_number} for claim_number in ("C2", None)),
    ]
    expected = [("C1", 1, 79, 0, 1, 1), ("C1", 1, 80, 1, 2, 1)]
    assert run(integrity.unmatched_reversals, {"claim_lines": lines}) == expected


def test_gaps_are_filled_only_by_batches_from_same_health_plan(run):
    lines = [line(claim_line=line_number) for line_number in "1369"] + [
        line(process_id="P2", claim_line=n) for n in "2344"
    ]
    lines.append(line(health_plan="B", claim_line="7"))
    assert run(integrity.gaps_filled_by_other_batches, {"claim_lines": lines}) == [
        ("P1", "C1", 1, 3, 1, 1, "closed"),
        ("P1", "C1", 3, 6, 2, 1, "narrowed"),
        ("P1", "C1", 6, 9, 2, 0, "open"),
    ]

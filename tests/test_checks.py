"""Tests for the error counts and argument validation of each check type."""

from dataclasses import dataclass

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from claimsieve import (
    CodeList,
    ConditionalCheck,
    DuplicateCheck,
    GapCheck,
    LineCheck,
    LookupCheck,
    NullCheck,
    PredicateCheck,
    QueryCheck,
    RangeCheck,
    failing_lines,
    profile,
    validate,
)
from claimsieve.plans import batch_checks
from claimsieve.plans.standard import standard_tests
from claimsieve.sources.inputs import read_claims
from claimsieve.sources.schemas import BATCH_SCHEMA
from tests.support import to_multiset, create_claims_df, line

RULE_DEFAULTS = {"name": "rule", "threshold": 0}


def errors(spark, check, rows):
    return {
        row.process_id: row.error_count
        for row in validate(create_claims_df(spark, rows), [check]).collect()
    }


def test_null_check_fails_only_when_all_columns_are_null(spark):
    rows = [
        line(place_of_service=None),
        line(place_of_service=""),
        line(place_of_service=None, bill_type="111"),
    ]
    assert errors(
        spark,
        NullCheck(columns=["place_of_service", "bill_type"], **RULE_DEFAULTS),
        rows,
    ) == {"P1": 1}


@pytest.mark.parametrize(
    ("entries", "expected"),
    [(["A", "A", "B"], 1), (["A", None], 0), ([], 4)],
    ids=["plain list", "null entry", "empty list"],
)
def test_lookup_check_follows_not_in_semantics(spark, any_size, entries, expected):
    pairs = [("A.", "Z"), ("Z", "Z"), ("Z", None), (None, None)]
    rows = [
        line(primary_diag_code=primary, secondary_diag_code=secondary)
        for primary, secondary in pairs
    ]
    codes = CodeList(
        spark.createDataFrame([(entry,) for entry in entries], "code string"), "code"
    )
    check = LookupCheck(
        columns=["replace(primary_diag_code, '.')", "secondary_diag_code"],
        code_list=codes,
        **RULE_DEFAULTS
    )
    assert errors(spark, check, rows) == {"P1": expected}


def test_conditional_check_applies_strict_cast_only_to_matching_lines(spark):
    rows = [line(bill_type="7"), line(bill_type="not a number", claim_status="DENIED")]
    check = ConditionalCheck(
        match="claim_status",
        values=["PAID"],
        check="int(bill_type)",
        condition="> 1",
        **RULE_DEFAULTS
    )
    assert errors(spark, check, rows) == {"P1": 1}


def test_range_check_bounds_are_inclusive_and_independent(spark):
    rows = [
        line(service_paid_amount=paid, allowed_amount="N/A")
        for paid in ("0", "5", "-1", "N/A")
    ]
    assert errors(
        spark, RangeCheck(value="paid", low=0, high="allowed", **RULE_DEFAULTS), rows
    ) == {"P1": 1}


def test_null_predicate_is_not_counted_as_failure(spark):
    rows = [line(member_id=member) for member in ("M1", "?", None)]
    assert errors(
        spark, PredicateCheck(fails="member_id not like 'M%'", **RULE_DEFAULTS), rows
    ) == {"P1": 1}


def test_gap_check_counts_each_gap_once_per_batch(spark):
    rows = [line(claim_line=number) for number in ("1", "2", "5", "5", "10", None)]
    rows += [line(process_id="P2", claim_line=number) for number in ("3", "4")]
    assert errors(spark, GapCheck(**RULE_DEFAULTS), rows) == {"P1": 2, "P2": 0}


def test_duplicate_check_counts_duplicate_keys_for_configured_plan_only(spark):
    rows = [line(claim_line=None)] * 3 + [line(claim_line="1"), line(claim_line="001")]
    rows += [line(health_plan="PlanB", process_id="P2")] * 2
    check = DuplicateCheck(
        columns=["claim_number", "claim_line"], health_plan="PlanA", **RULE_DEFAULTS
    )
    assert errors(spark, check, rows) == {"P1": 1}


def test_duplicate_checks_in_shared_scan_use_independent_keys(spark):
    rows = [
        line(),
        line(claim_line="2"),
        line(claim_line="2", member_id=None),
        line(claim_line=None, member_id=None),
    ]
    keys = {
        "line": ["claim_line"],
        "member": ["member_id"],
        "both": ["claim_line", "member_id"],
        "all": ["process_id"],
    }
    checks = [
        DuplicateCheck(name=name, columns=columns, threshold=0)
        for name, columns in keys.items()
    ]
    result_df = validate(create_claims_df(spark, rows), checks).select(
        "test_name", "error_count"
    )
    assert dict(result_df.collect()) == {"line": 1, "member": 2, "both": 0, "all": 1}


def test_validates_and_profiles_exactly_the_requested_batches(spark, any_size):
    lines_df = create_claims_df(
        spark, [line(), line(), line(process_id="not asked for")]
    )
    batches_df = spark.createDataFrame(
        [("PlanA", "P1"), ("PlanA", "P1"), ("PlanA", "empty")], BATCH_SCHEMA
    )
    for result_df in (
        validate(lines_df, [GapCheck(**RULE_DEFAULTS)], batches_df),
        profile(lines_df, ["member_id"], batches_df),
    ):
        assert to_multiset(result_df.select("process_id", "total_count")) == {
            ("P1", 2): 1,
            ("empty", 0): 1,
        }


def test_profile_computes_min_max_on_native_type_before_truncating(spark):
    lines_df = create_claims_df(
        spark,
        [line(record_id=9, claim_line="9"), line(record_id=1000, claim_line="1000")],
    )
    min_max_df = profile(
        lines_df, ["record_id", "claim_line"], extreme_length=3
    ).select("min_value", "max_value")
    assert to_multiset(min_max_df) == {("9", "100"): 1, ("100", "9"): 1}


def test_selection_runs_plan_specific_checks_only_when_plan_is_set(spark, odd_data):
    whole_plan_df = batch_checks.validate_whole_plans(spark, odd_data).filter(
        "health_plan = 'TessmirNM'"
    )
    selection_df = batch_checks.validate_selection(
        spark, odd_data, health_plan="TessmirNM"
    )
    assert to_multiset(selection_df.select(whole_plan_df.columns[1:])) == to_multiset(
        whole_plan_df.drop("health_plan")
    )
    assert (
        batch_checks.validate_selection(spark, odd_data, process_id="P1").count() == 10
    )


def test_query_check_scopes_window_functions_to_each_batch(spark, odd_data):
    sql = """
        SELECT * FROM (
            SELECT lead(line_number) OVER (PARTITION BY claim_number ORDER BY line_number) - line_number AS step
            FROM {lines}
        ) WHERE step > 1 -- a trailing comment
    """
    lines_df = read_claims(spark, odd_data)
    assert to_multiset(
        validate(lines_df, [QueryCheck(query=sql, **RULE_DEFAULTS)])
    ) == to_multiset(validate(lines_df, [GapCheck(**RULE_DEFAULTS)]))


def test_query_check_supports_literal_braces_and_self_joins(spark):
    sql = """
        SELECT a.record_id FROM {lines} a LEFT ANTI JOIN {lines} b ON a.replaces_claim_number = b.claim_number
        WHERE a.replaces_claim_number RLIKE '^C[0-9]{1}$'
    """
    replacement = {"claim_number": "C2", "replaces_claim_number": "C1"}
    rows = [line(), line(**replacement), line(process_id="P2", **replacement)]
    assert errors(spark, QueryCheck(query=sql, **RULE_DEFAULTS), rows) == {
        "P1": 0,
        "P2": 1,
    }


def test_query_check_scopes_subqueries_by_batch_keys(spark):
    checks = [
        QueryCheck(
            query="SELECT * FROM {lines} WHERE paid > (SELECT min(paid) FROM {lines})",
            **RULE_DEFAULTS
        )
    ]
    lines_df = create_claims_df(
        spark,
        [
            line(),
            line(service_paid_amount="90"),
            line(process_id="P2", service_paid_amount="1"),
        ],
    )
    assert dict(validate(lines_df, checks)["process_id", "error_count"].collect()) == {
        "P1": 1,
        "P2": 0,
    }
    assert (
        validate(
            lines_df, checks, spark.createDataFrame([("PlanA", "P1")], BATCH_SCHEMA)
        )
        .first()
        .error_count
        == 1
    )
    assert validate(lines_df, checks, keys=[]).first().error_count == 2


def test_query_check_accepts_callable(spark):
    def find_multi_line_claims(lines_df, keys):
        return lines_df.groupBy(*keys, "claim_number").count().filter("count > 1")

    rows = [line(), line(), line(process_id="P2")]
    assert errors(
        spark, QueryCheck(query=find_multi_line_claims, **RULE_DEFAULTS), rows
    ) == {"P1": 1, "P2": 0}


def test_custom_check_produces_results_and_failure_detail(spark):
    @dataclass(frozen=True, kw_only=True)
    class PatternCheck(LineCheck):
        category = "pattern_check"
        pattern: str

        def apply(self, lines_df):
            return lines_df, ~col("member_id").rlike(self.pattern)

    lines_df = create_claims_df(
        spark, [line(), line(record_id=2, member_id="?"), line(member_id=None)]
    )
    checks = [PatternCheck(pattern="^M", **RULE_DEFAULTS)]
    detail_df = failing_lines(
        lines_df, checks, validate(lines_df, checks), ["record_id", "bill_type"]
    )
    assert to_multiset(detail_df) == {
        ("PlanA", "P1", "pattern_check", "rule", 2, None): 1
    }


def test_batch_results_are_independent_of_other_batches(spark, odd_data):
    checks = standard_tests(spark, odd_data)
    expected_df = validate(read_claims(spark, odd_data), checks).filter(
        "health_plan = 'TessmirNM' and process_id = 'P1'"
    )
    assert to_multiset(
        validate(read_claims(spark, odd_data, "TessmirNM", "P1"), checks)
    ) == to_multiset(expected_df)


@pytest.mark.parametrize(
    "build",
    [
        lambda: NullCheck(columns=[], **RULE_DEFAULTS),
        lambda: NullCheck(columns="member_id", **RULE_DEFAULTS),
        lambda: ConditionalCheck(
            match="claim_status",
            values=[],
            check="paid",
            condition="> 0",
            **RULE_DEFAULTS
        ),
        lambda: RangeCheck(value="paid", **RULE_DEFAULTS),
        lambda: QueryCheck(query="SELECT 1", **RULE_DEFAULTS),
    ],
)
def test_rejects_invalid_check_definitions(build):
    with pytest.raises(ValueError):
        build()


def test_invalid_arguments_fail_before_execution(spark):
    lines_df = create_claims_df(spark, [line()])
    with pytest.raises(ValueError, match="overwrite"):
        validate(
            lines_df,
            [
                GapCheck(**RULE_DEFAULTS),
                NullCheck(columns=["member_id"], **RULE_DEFAULTS),
            ],
        )
    with pytest.raises(ValueError, match="health_plan"):
        validate(
            lines_df,
            [GapCheck(health_plan="PlanA", **RULE_DEFAULTS)],
            keys=["process_id"],
        )
    with pytest.raises(AnalysisException, match="memberid"):
        validate(lines_df, [NullCheck(columns=["memberid"], **RULE_DEFAULTS)])
    for columns in (None, [], ["memberid"]):
        with pytest.raises(ValueError):
            profile(lines_df, columns)

"""The standard tests and profiled columns that a run uses by default.

The tests expect lines with parsed numeric columns, as returned by ``read_claims`` and ``with_numbers``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from claimsieve.functions.values import diagnosis_form, is_zero_amount, service_form
from claimsieve.operators.checks import (
    Check,
    ConditionalCheck,
    DuplicateCheck,
    GapCheck,
    LookupCheck,
    NullCheck,
)
from claimsieve.operators.duplicates import DuplicateKey
from claimsieve.operators.lookups import CodeList
from claimsieve.sources.inputs import read_table

MODEL_NAME = "claims_source"

PROFILE_CATEGORY = "column_profile"
PROFILE_PREFIX = "ColumnProfile_"
PROFILED_COLUMNS = (
    "member_id",
    "dos_from",
    "paid_date",
    "service_code",
    "claim_status",
    "line_of_business",
    "service_paid_amount",
    "primary_diag_code",
)

# Claim statuses, in full and abbreviated form.
PAID = ("PAID", "P")
DENIED = ("DENIED", "D")
REVERSED = ("REVERSED", "R")

DIAGNOSIS_COLUMNS = (
    "primary_diag_code",
    "secondary_diag_code",
    "diag_code3",
    "diag_code4",
    "diag_code5",
)

# Maps each lookup table to its code column and the function that normalizes a line's value to match it.
CODE_LISTS = {
    "diagnosis_codes": ("diagnosis_code_nodec", diagnosis_form),
    "service_codes": ("service_code", service_form),
}

# Key columns that identify duplicate lines, for the health plans that define them.
DUPLICATE_KEYS = (
    DuplicateKey("OrvelaVT", ("claim_number", "claim_line")),
    DuplicateKey(
        "TessmirNM",
        ("claim_number", "claim_line", "dos_from", "paid_date", "service_paid_amount"),
    ),
)


def code_list(spark: SparkSession, source: str, name: str) -> CodeList:
    """Load a standard code list by name."""
    column, normalize = CODE_LISTS[name]
    return CodeList(read_table(spark, source, name), column, normalize)


def build_null_checks() -> list[NullCheck]:
    """Build the checks that a line has a place of service or a bill type, and at least one diagnosis."""
    return [
        NullCheck(
            name="PlaceofService_BillType_NullCheck",
            columns=["place_of_service", "bill_type"],
            threshold=5,
        ),
        NullCheck(name="DX1_DX5_NullCheck", columns=DIAGNOSIS_COLUMNS, threshold=5),
    ]


def build_diagnosis_check(spark: SparkSession, source: str) -> LookupCheck:
    """Build the check that at least one of the first two diagnoses is a current code."""
    codes = code_list(spark, source, "diagnosis_codes")
    return LookupCheck(
        name="DX1_DX2_Lookup_Check",
        columns=DIAGNOSIS_COLUMNS[:2],
        code_list=codes,
        threshold=1,
    )


def build_service_check(spark: SparkSession, source: str) -> LookupCheck:
    """Build the check that the service code is a current code."""
    codes = code_list(spark, source, "service_codes")
    return LookupCheck(
        name="ServiceCode_Lookup_Check",
        columns=["service_code"],
        code_list=codes,
        threshold=5,
    )


def build_status_checks() -> list[ConditionalCheck]:
    """Build the checks that the sign of the paid amount is consistent with the claim status."""
    return [
        ConditionalCheck(
            name=name,
            match="claim_status",
            values=statuses,
            check="paid",
            condition=failure_condition,
            threshold=5,
        )
        for name, statuses, failure_condition in (
            ("PaidClaims_PositivePaidAmount_Check", PAID, "< 0"),
            ("DeniedClaims_ZeroPaidAmount_Check", DENIED, "!= 0"),
            ("ReverseClaims_NegativeAmount_Check", REVERSED, "> 0"),
        )
    ]


def build_zero_amount_checks() -> list[ConditionalCheck]:
    """Build the checks that the paid amount is zero when the allowed or submitted amount is zero."""
    return [
        ConditionalCheck(
            name=name,
            match=is_zero,
            values=[True],
            check="paid",
            condition="!= 0",
            threshold=5,
        )
        for name, is_zero in (
            (
                "Zero_AllowedAmount_NonZero_PaidAmount_Check",
                is_zero_amount("allowed_amount"),
            ),
            (
                "Zero_SubmittedAmount_NonZero_PaidAmount_Check",
                is_zero_amount("submitted_amount"),
            ),
        )
    ]


def build_gap_check() -> GapCheck:
    """Build the check that a claim's line numbers are consecutive."""
    return GapCheck(name="Missing_ClaimLines_Check", threshold=0)


def build_duplicate_checks() -> list[DuplicateCheck]:
    """Build a duplicate check for each health plan that defines a duplicate key."""
    return [
        DuplicateCheck(
            name=f"Client_Specific_Duplicate_Check_{plan}",
            health_plan=plan,
            columns=key,
            threshold=0,
        )
        for plan, key in DUPLICATE_KEYS
    ]


def build_line_checks(spark: SparkSession, source: str) -> list[Check]:
    """Build the nine line-level checks, which evaluate each line independently."""
    lookup_checks = [
        build_diagnosis_check(spark, source),
        build_service_check(spark, source),
    ]
    return [
        *build_null_checks(),
        *lookup_checks,
        *build_status_checks(),
        *build_zero_amount_checks(),
    ]


def standard_tests(spark: SparkSession, source: str) -> list[Check]:
    """Return the line-level checks, the gap check and each health plan's duplicate check."""
    return [
        *build_line_checks(spark, source),
        build_gap_check(),
        *build_duplicate_checks(),
    ]

"""Read-only jobs that check every batch in the staging table, whether or not it is queued."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, trim

from claimsieve.functions import verdicts
from claimsieve.functions.times import to_utc_date
from claimsieve.functions.values import ascii_upper
from claimsieve.operators.checks import (
    Check,
    ConditionalCheck,
    Expression,
    LookupCheck,
    QueryCheck,
    RangeCheck,
)
from claimsieve.operators.enrolment import with_enrolment
from claimsieve.operators.lookups import CodeList
from claimsieve.operators.reshape import stack
from claimsieve.operators.validation import (
    VERDICT_COLUMNS,
    flag_failing_lines,
    validate,
)
from claimsieve.plans import standard
from claimsieve.sources.inputs import read_claims, read_table, load_referenced_tables
from claimsieve.sources.schemas import BATCH_KEY

CLAIMS_WITH_SEVERAL_MEMBERS = """
    SELECT claim_number
    FROM {lines}
    WHERE claim_number IS NOT NULL
    GROUP BY claim_number
    HAVING count(DISTINCT member_id) > 1
"""

# Rules that span multiple lines or tables, as (name, threshold, SQL) tuples.
CROSS_TABLE_RULES = (
    (
        "High_Paid_Check",
        1,
        "SELECT * FROM {lines} WHERE paid * (SELECT count(paid) FROM {lines}) > 10 * (SELECT sum(paid) FROM {lines})",
    ),
    (
        "Mixed_Status_Check",
        1,
        """SELECT * FROM {lines} WHERE claim_status IN ('DENIED', 'D')
           AND claim_number IN (SELECT claim_number FROM {lines} WHERE claim_status IN ('PAID', 'P'))""",
    ),
    (
        "First_Line_Check",
        1,
        """SELECT DISTINCT claim_number FROM {lines} line WHERE claim_number IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM {lines} other WHERE other.claim_number = line.claim_number AND other.line_number = 1)""",
    ),
    (
        "Paid_NonMember_Check",
        1,
        """SELECT * FROM {lines} LEFT ANTI JOIN member_roster USING (health_plan, member_id)
           WHERE to_amount(service_paid_amount) > 0""",
    ),
)


def build_sql_check(
    spark: SparkSession, source: str, name: str, threshold: float, query: str
) -> QueryCheck:
    """Build a check from SQL that references one batch as ``{lines}`` and any table in ``source`` by name."""
    return QueryCheck(
        name=name,
        threshold=threshold,
        query=query,
        tables=load_referenced_tables(spark, source, query),
    )


def check_batches(
    spark: SparkSession, source: str, checks: Sequence[Check]
) -> DataFrame:
    """Return counts and result status for each batch and check."""
    return validate(read_claims(spark, source), checks).select(
        *BATCH_KEY, "test_name", *VERDICT_COLUMNS
    )


def _run_single_check(spark: SparkSession, source: str, check: Check) -> DataFrame:
    return check_batches(spark, source, [check]).drop("test_name")


def null_checks(spark: SparkSession, source: str) -> DataFrame:
    """Check for lines with neither place of service nor bill type, and for lines without any diagnosis.

    A line passes if any column in the group is non-null, even an empty string. Returns two rows per batch.
    """
    return check_batches(spark, source, standard.build_null_checks())


def conditional_value_checks(spark: SparkSession, source: str) -> DataFrame:
    """Check for paid amounts that are inconsistent with the status, and for zero allowed or submitted amounts.

    Statuses are matched exactly, and null or unparseable amounts are not errors. Returns five rows per batch.
    """
    return check_batches(
        spark,
        source,
        [*standard.build_status_checks(), *standard.build_zero_amount_checks()],
    )


def diagnosis_lookup_check(spark: SparkSession, source: str) -> DataFrame:
    """Check for lines on which neither of the first two diagnoses is a current code.

    Dots are ignored. A line passes if either diagnosis is null or in the code list. Returns one row per batch.
    """
    return _run_single_check(
        spark, source, standard.build_diagnosis_check(spark, source)
    )


def service_code_lookup_check(spark: SparkSession, source: str) -> DataFrame:
    """Check for service codes that are not current.

    Padding and any modifier after the fifth character are ignored. Returns one row per batch.
    """
    return _run_single_check(spark, source, standard.build_service_check(spark, source))


def missing_claim_lines_check(spark: SparkSession, source: str) -> DataFrame:
    """Check for gaps in claim line numbers.

    Each gap counts as one error, regardless of size. Missing leading or trailing lines are not detected, and lines
    in other batches do not fill gaps. Returns one row per batch.
    """
    return _run_single_check(spark, source, standard.build_gap_check())


def client_duplicate_check(spark: SparkSession, source: str) -> DataFrame:
    """Check for duplicate lines using each plan's key; plans without a key produce no rows.

    Each duplicate key counts as one error, regardless of how many lines share it, so the error rate never exceeds
    50 percent. Raw values are compared with null-safe equality.
    """
    return check_batches(spark, source, standard.build_duplicate_checks())


def custom_query_check(
    spark: SparkSession,
    source: str,
    query: str = CLAIMS_WITH_SEVERAL_MEMBERS,
    threshold: float = 0,
) -> DataFrame:
    """Check each batch with a SQL query that references it as ``{lines}`` and returns its errors.

    The default rule finds claims whose lines reference more than one member.
    """
    return _run_single_check(
        spark,
        source,
        build_sql_check(spark, source, "Custom_Query_Check", threshold, query),
    )


def cross_table_rule_checks(
    spark: SparkSession,
    source: str,
    rules: Sequence[tuple[str, float, str]] = CROSS_TABLE_RULES,
) -> DataFrame:
    """Check each batch with SQL rules that use subqueries and other tables, given as (name, threshold, SQL) tuples.

    Every ``{lines}`` reference is scoped to one batch. The default rules find payments above ten times the batch mean,
    denied lines of paid claims, claims without a first line, and payments for members not on the plan's roster.
    """
    return check_batches(
        spark, source, [build_sql_check(spark, source, *rule) for rule in rules]
    )


def expression_rule_check(
    spark: SparkSession,
    source: str,
    match: Expression | None = None,
    values: Sequence[object] = standard.PAID,
    check: str = "paid - allowed",
    condition: str = "> 0",
    threshold: float = 5,
) -> DataFrame:
    """Check for lines where ``match`` is in ``values`` and ``check`` satisfies ``condition``.

    The default rule finds lines with a paid status (ignoring case and padding) whose paid amount exceeds the
    allowed amount.
    """
    rule = ConditionalCheck(
        name="Expression_Rule_Check",
        match=ascii_upper(trim("claim_status")) if match is None else match,
        values=values,
        check=check,
        condition=condition,
        threshold=threshold,
    )
    return _run_single_check(spark, source, rule)


def value_range_checks(
    spark: SparkSession, source: str, checks: Sequence[RangeCheck] | None = None
) -> DataFrame:
    """Check that values are within bounds.

    By default, submitted amounts must be between 0 and 5,000, and the paid date between the service and load dates.
    """
    if checks is None:
        load_date = to_utc_date("loaded_at")
        checks = [
            RangeCheck(
                name="SubmittedAmount_Range_Check",
                value="submitted",
                low=0,
                high=5000,
                threshold=1,
            ),
            RangeCheck(
                name="PaidDate_Range_Check",
                value="paid_date",
                low="dos_from",
                high=load_date,
                threshold=1,
            ),
        ]
    return check_batches(spark, source, checks)


def member_lookup_check(
    spark: SparkSession, source: str, threshold: float = 5
) -> DataFrame:
    """Check for members missing from their plan's roster, regardless of enrolment dates.

    Each plan's roster is a separate lookup list: a null member ID in it disables the test for that plan, and every
    line fails for a plan without a roster. Returns one row per batch.
    """
    roster = CodeList(
        read_table(spark, source, "member_roster"), "member_id", per=["health_plan"]
    )
    check = LookupCheck(
        name="Member_Lookup_Check",
        columns=["member_id"],
        code_list=roster,
        threshold=threshold,
    )
    return _run_single_check(spark, source, check)


def member_coverage_check(
    spark: SparkSession, source: str, threshold: float = 5
) -> DataFrame:
    """Check for service dates outside the enrolment periods of members on the roster.

    ``checked_count`` is the number of lines with a service date and a member on the roster.
    """
    lines = with_enrolment(
        read_claims(spark, source), read_table(spark, source, "member_roster")
    )
    counts_df = lines.groupBy(*BATCH_KEY).agg(
        count("enrolled").alias("checked_count"),
        count("*").alias("total_count"),
        count_if(~col("enrolled")).alias("error_count"),
    )
    return counts_df.withColumns(verdicts.build_verdict_columns(threshold))


def validate_whole_plans(spark: SparkSession, source: str) -> DataFrame:
    """Run the standard tests with each plan as one batch, so gaps and duplicates are evaluated across processes.

    The worklist is ignored. Returns one row per plan and applicable test.
    """
    results_df = validate(
        read_claims(spark, source),
        standard.standard_tests(spark, source),
        keys=["health_plan"],
    )
    return results_df.select("health_plan", "test_name", *VERDICT_COLUMNS)


def validate_selection(
    spark: SparkSession,
    source: str,
    health_plan: str | None = None,
    process_id: str | None = None,
) -> DataFrame:
    """Run the standard tests on all lines as one batch, optionally filtered by plan, process or both.

    Plan-specific tests run only if that plan is selected. ``fails_run`` is based on the exact error percentage.
    """
    checks = [
        replace(check, health_plan=None)
        for check in standard.standard_tests(spark, source)
        if check.health_plan in (None, health_plan)
    ]
    results_df = validate(
        read_claims(spark, source, health_plan, process_id), checks, keys=[]
    )
    return results_df.withColumn("fails_run", verdicts.exceeds_threshold())


def validate_ignoring_case(spark: SparkSession, source: str) -> DataFrame:
    """Run the string-matching tests twice: with exact matching, and ignoring case and trailing spaces.

    Use this to explain why results differ from those of a database whose collation ignores case and trailing
    spaces. Returns both error counts and both result statuses per batch and test.
    """
    lookup_checks = [
        standard.build_diagnosis_check(spark, source),
        standard.build_service_check(spark, source),
    ]
    status_checks = standard.build_status_checks()
    lines, exact_failures = flag_failing_lines(
        read_claims(spark, source), [*lookup_checks, *status_checks]
    )
    lines, ignore_case_failures = flag_failing_lines(
        lines,
        [
            replace(check, code_list=check.code_list.ignoring_case())
            for check in lookup_checks
        ]
        + [replace(check, ignore_case=True) for check in status_checks],
    )
    test_rows = [
        (
            check.name,
            check.threshold,
            count_if(exact_failures[check.name]),
            count_if(ignore_case_failures[check.name]),
        )
        for check in (*lookup_checks, *status_checks)
    ]
    counts_df = lines.groupBy(*BATCH_KEY).agg(
        count("*").alias("total_count"),
        stack(test_rows, "test_name", "threshold", "exact_errors", "loose_errors"),
    )
    return counts_df.select(
        *BATCH_KEY,
        "test_name",
        "total_count",
        "exact_errors",
        "loose_errors",
        verdicts.result_status(col("threshold"), "exact_errors").alias("exact_status"),
        verdicts.result_status(col("threshold"), "loose_errors").alias("loose_status"),
    )

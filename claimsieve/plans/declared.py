"""Rules that users declare in a table rather than in code.

The table is configuration: its valid rows are converted to checks, which share scans like any other checks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    exists,
    forall,
    isnotnull,
    isnull,
    split,
    transform,
    trim,
    when,
)

from claimsieve.functions.values import AMOUNT_COLUMN_ALIASES
from claimsieve.operators.checks import (
    Check,
    ConditionalCheck,
    DuplicateCheck,
    LookupCheck,
    NullCheck,
)
from claimsieve.operators.lookups import CodeList
from claimsieve.operators.reshape import union_all
from claimsieve.operators.validation import VERDICT_COLUMNS, validate
from claimsieve.operators.worklist import active_entries
from claimsieve.plans.runner import Runner
from claimsieve.plans.standard import CODE_LISTS, code_list
from claimsieve.sources.inputs import create_empty_df, read_claims, read_table
from claimsieve.sources.logs import Logs
from claimsieve.sources.schemas import (
    BATCH_KEY,
    PROFILE_METRICS_SCHEMA,
    SUMMARY_LOG_SCHEMA,
    STRING,
)

DECLARED_MODEL_NAME = "declared_rules"

CHECK_TYPES = (NullCheck, LookupCheck, DuplicateCheck, ConditionalCheck)
COMPARISON_OPERATORS = ("<", "<=", "=", "!=", ">=", ">")

# Limits the size of the generated code per scan; additional rules run in separate scans.
RULES_PER_SCAN = 50


def validate_rules(rules: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``columns``, the parsed column list, and ``problem``, the first reason a rule cannot run on ``lines``."""
    all_columns = lines.columns
    string_columns = [field.name for field in lines.schema if field.dataType == STRING]
    is_null_check, is_lookup, is_duplicate, is_conditional = (
        col("test_category") == cls.category for cls in CHECK_TYPES
    )

    def all_columns_in(allowed_columns: list[str]) -> Column:
        return forall("columns", lambda name: name.isin(allowed_columns))

    valid_conditional_columns = col("match_column").isin(string_columns) & col(
        "check_column"
    ).isin(*AMOUNT_COLUMN_ALIASES)
    valid_column_list = when(is_lookup, all_columns_in(string_columns)).otherwise(
        all_columns_in(all_columns)
    )
    requirements = {
        "bad_category": is_null_check | is_lookup | is_duplicate | is_conditional,
        "no_threshold": col("threshold").isNotNull(),
        "bad_column": when(is_conditional, valid_conditional_columns).otherwise(
            valid_column_list
        ),
        "bad_lookup": ~is_lookup | col("lookup_table").isin(*CODE_LISTS),
        "no_plan": ~is_duplicate | col("health_plan").isNotNull(),
        "no_values": ~is_conditional | exists("match_values", isnotnull),
        "bad_condition": ~is_conditional
        | (
            col("check_value").isNotNull()
            & col("check_operator").isin(*COMPARISON_OPERATORS)
        ),
    }
    violations = (
        when(is_met, None).otherwise(problem)
        for problem, is_met in requirements.items()
    )
    columns = array_distinct(
        transform(split("column_list", ","), lambda name: trim(name))
    )
    return rules.withColumn("columns", columns).withColumn(
        "problem", coalesce(*violations)
    )


def _read_validated_rules(spark: SparkSession, source: str) -> DataFrame:
    lines = read_table(spark, source, "claim_lines", keep_other_columns=True)
    return validate_rules(read_table(spark, source, "declared_rules"), lines)


def declared_rule_guard(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each declared rule is valid, and the reason if it is not.

    The jobs that run declared rules silently skip invalid ones, so check this report after changing the table.
    """
    return _read_validated_rules(spark, source).select(
        "rule_id", "test_name", "problem", isnull("problem").alias("usable")
    )


def load_declared_checks(
    spark: SparkSession, source: str, check_types: Sequence[type[Check]] = CHECK_TYPES
) -> list[Check]:
    """Return the valid rules of the given types as checks.

    Declared names may be duplicated or null, so each check name is suffixed with its rule id.
    """
    rules = _read_validated_rules(spark, source)
    valid_rules = rules.filter(
        col("test_category").isin([cls.category for cls in check_types])
        & isnull("problem")
    )
    get_code_list = cache(partial(code_list, spark, source))
    return [
        _rule_to_check(rule, get_code_list)
        for rule in sorted(valid_rules.collect(), key=attrgetter("rule_id"))
    ]


def _rule_to_check(rule: Row, get_code_list: Callable[[str], CodeList]) -> Check:
    name = f"{'Rule' if rule.test_name is None else rule.test_name}_{rule.rule_id}"
    common_kwargs = {
        "name": name,
        "threshold": rule.threshold,
        "health_plan": rule.health_plan,
    }
    if rule.test_category == NullCheck.category:
        return NullCheck(columns=rule.columns, **common_kwargs)
    if rule.test_category == DuplicateCheck.category:
        return DuplicateCheck(columns=rule.columns, **common_kwargs)
    if rule.test_category == LookupCheck.category:
        return LookupCheck(
            columns=rule.columns,
            code_list=get_code_list(rule.lookup_table),
            **common_kwargs,
        )
    return ConditionalCheck(
        match=rule.match_column,
        values=[value for value in rule.match_values if value is not None],
        check=AMOUNT_COLUMN_ALIASES[rule.check_column],
        condition=f"{rule.check_operator} {rule.check_value:f}",
        **common_kwargs,
    )


def _chunk_checks(checks: Sequence[Check]) -> list[Sequence[Check]]:
    return [
        checks[start : start + RULES_PER_SCAN]
        for start in range(0, len(checks), RULES_PER_SCAN)
    ]


def _check_all_batches(
    spark: SparkSession, source: str, check_type: type[Check]
) -> DataFrame:
    lines = read_claims(spark, source)
    results = [
        validate(lines, checks)
        for checks in _chunk_checks(load_declared_checks(spark, source, [check_type]))
    ]
    return union_all(
        results or [create_empty_df(spark, SUMMARY_LOG_SCHEMA)]
    ).selectExpr(
        "bigint(substring_index(test_name, '_', -1)) as rule_id",
        *BATCH_KEY,
        *VERDICT_COLUMNS,
    )


def declared_null_checks(spark: SparkSession, source: str) -> DataFrame:
    """Run the declared null rules, which fail a line when all the listed columns are null."""
    return _check_all_batches(spark, source, NullCheck)


def declared_conditional_checks(spark: SparkSession, source: str) -> DataFrame:
    """Run the declared rules that fail a line when a column has a listed value and an amount meets a condition."""
    return _check_all_batches(spark, source, ConditionalCheck)


def declared_lookup_checks(spark: SparkSession, source: str) -> DataFrame:
    """Run the declared lookup rules, which fail a line when none of the listed columns matches the code list."""
    return _check_all_batches(spark, source, LookupCheck)


def declared_duplicate_checks(spark: SparkSession, source: str) -> DataFrame:
    """Run the declared duplicate rules; a plan may have several, each with its own key."""
    return _check_all_batches(spark, source, DuplicateCheck)


def log_declared_rules(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Run all valid declared rules on the active batches, update the summary and failure logs, and return the results.

    Rows are logged under a separate model name, so they never overwrite those of the standard tests.
    """
    lines = read_claims(spark, source)
    logs = Logs(spark, output_dir, source)
    entries = active_entries(logs.entries())
    results = [
        create_empty_df(spark, SUMMARY_LOG_SCHEMA).drop(*PROFILE_METRICS_SCHEMA.names)
    ]
    for checks in _chunk_checks(load_declared_checks(spark, source)):
        runner = Runner(lines, logs, checks, model_name=DECLARED_MODEL_NAME)
        findings = runner.check(entries, runner.log_summary)
        runner.log_failing_lines(findings)
        results.append(findings.results)
    return union_all(results)

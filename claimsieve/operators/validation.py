"""Run any number of checks on any number of batches in a single query plan."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    when,
)

from claimsieve.functions import verdicts
from claimsieve.functions.values import register_sql_functions
from claimsieve.operators.checks import BatchCheck, Check, LineCheck, QueryCheck
from claimsieve.operators.joins import (
    deduplicate_rows,
    join_measured_lookup,
    measure_for_broadcast,
    filter_by_keys,
)
from claimsieve.operators.reshape import stack, union_all
from claimsieve.sources.schemas import BATCH_KEY, DETAIL_COLUMNS, THRESHOLD

VERDICT_COLUMNS = ("total_count", "error_count", "error_percentage", "result_status")


def flag_failing_lines(
    lines: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``lines`` prepared for the line checks, and a mapping of test name to failure condition."""
    _require_distinct_names(checks)
    register_sql_functions(lines.sparkSession)
    failure_conditions = {}
    for check in checks:
        if isinstance(check, LineCheck):
            lines, condition = check.apply(lines)
            if check.health_plan is not None:
                condition = (col("health_plan") == check.health_plan) & condition
            failure_conditions[check.name] = coalesce(condition, lit(False))
    return lines, failure_conditions


def fails_any_test(failure_conditions: Mapping[str, Column]) -> Column:
    """Return whether a line fails at least one test."""
    return greatest(lit(False), *failure_conditions.values())


def get_failed_test_names(failure_conditions: Mapping[str, Column]) -> list[Column]:
    """Return one expression per test, sorted by name: the test name if the line fails it, otherwise null."""
    return [when(failure_conditions[name], name) for name in sorted(failure_conditions)]


def get_line_failures(
    lines: DataFrame, checks: Sequence[Check], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns``, ``test_name`` and ``test_category`` for each line and line check that it fails."""
    lines, failure_conditions = flag_failing_lines(lines, checks)
    category_map = create_map(
        *(lit(value) for check in checks for value in (check.name, check.category))
    )
    return (
        lines.select(
            *columns,
            explode(
                array(*get_failed_test_names(failure_conditions)).cast("array<string>")
            ).alias("test_name"),
        )
        .filter("test_name is not null")
        .withColumn(
            "test_category", category_map.cast("map<string, string>")[col("test_name")]
        )
    )


def count_line_errors(
    lines: DataFrame, checks: Sequence[Check], keys: Sequence[str] = BATCH_KEY
) -> DataFrame:
    """Count each batch's lines and its errors per line check in one aggregation. Also supports streaming input."""
    lines, failure_conditions = flag_failing_lines(lines, checks)
    error_counts = [
        count_if(failure_conditions[check.name]).alias(name)
        for name, check in _assign_count_columns(checks)
        if check.name in failure_conditions
    ]
    return lines.groupBy(*keys).agg(F.count("*").alias("total_count"), *error_counts)


def unpivot_check_counts(
    counts_df: DataFrame, checks: Sequence[Check], keys: Sequence[str] = BATCH_KEY
) -> DataFrame:
    """Unpivot per-batch counts into one row per batch and applicable check."""
    test_rows = [
        (check.category, check.name, col(name), str(check.threshold), check.health_plan)
        for name, check in _assign_count_columns(checks)
    ]
    unpivot_expr = stack(
        test_rows, "test_category", "test_name", "error_count", "_limit", "_plan"
    )
    unpivoted_df = counts_df.select(*keys, "total_count", unpivot_expr)
    if any(check.health_plan is not None for check in checks):
        unpivoted_df = unpivoted_df.filter("_plan is null or _plan = health_plan")
    threshold = col("_limit").cast(THRESHOLD)
    return unpivoted_df.select(
        *keys,
        "test_category",
        "test_name",
        "total_count",
        "error_count",
        threshold.alias("threshold_percentage"),
        verdicts.error_percentage().alias("error_percentage"),
        verdicts.result_status(threshold).alias("result_status"),
    )


def validate(
    lines: DataFrame,
    checks: Sequence[Check],
    batches_df: DataFrame | None = None,
    keys: Sequence[str] = BATCH_KEY,
) -> DataFrame:
    """Return counts, error percentage and PASS or FAIL status for each batch and applicable check.

    ``keys`` identify a batch; if empty, all lines form one batch. If ``batches_df`` is given (duplicates
    allowed), exactly those batches are validated, and empty ones pass with zero counts. A check that references
    an unknown column raises an error here, before any line is read.
    """
    if not checks:
        raise ValueError("there are no checks to run")
    health_plans = {check.health_plan for check in checks}
    if health_plans != {None} and "health_plan" not in keys:
        raise ValueError(
            "a check of one plan needs batches that are told apart by health_plan"
        )
    if None not in health_plans:
        lines = lines.filter(col("health_plan").isin(sorted(health_plans)))
    if batches_df is not None:
        lines = filter_by_keys(lines, batches_df, keys)

    totals_df = count_line_errors(lines, checks, keys)
    batch_checks_by_type = defaultdict(dict)
    for name, check in _assign_count_columns(checks):
        if isinstance(check, QueryCheck) and isinstance(check.query, str):
            # SQL checks need the list of batches; reuse the totals to avoid another scan.
            totals_df = check.with_error_count(totals_df, lines, keys, name)
        elif isinstance(check, BatchCheck):
            batch_checks_by_type[type(check)][name] = check
    count_dfs = [totals_df]
    count_dfs += [
        check_type.count_together(lines, keys, named_checks)
        for check_type, named_checks in batch_checks_by_type.items()
    ]
    sum_exprs = [
        expr(f"nvl(sum({name}), 0) as {name}")
        for name in ("total_count", *dict(_assign_count_columns(checks)))
    ]

    if batches_df is not None:
        # Empty batches have no counts but must still appear in the output.
        count_dfs.append(batches_df.select(*keys))
    counts_df = (
        union_all(count_dfs).groupBy(*keys).agg(*sum_exprs)
        if len(count_dfs) > 1
        else totals_df
    )
    return unpivot_check_counts(counts_df, checks, keys)


def failing_lines(
    lines: DataFrame,
    checks: Sequence[Check],
    results_df: DataFrame,
    columns: Sequence[str] = DETAIL_COLUMNS,
) -> DataFrame:
    """Return the failing lines for each line check marked FAIL in ``results_df``, the output of :func:`validate`.

    ``results_df`` is read twice and should be materialized.
    """
    line_check_names = [check.name for check in checks if isinstance(check, LineCheck)]
    failed_results_df = results_df.filter(
        (col("result_status") == verdicts.FAIL)
        & col("test_name").isin(line_check_names)
    )
    failed_tests_df, can_broadcast = measure_for_broadcast(
        deduplicate_rows(failed_results_df.select(*BATCH_KEY, "test_name"))
    )
    # The failed batch lookup is no larger than the failed test lookup, so one size check covers both joins.
    failed_batch_lines = join_measured_lookup(
        lines,
        deduplicate_rows(failed_tests_df.select(*BATCH_KEY)),
        can_broadcast,
        BATCH_KEY,
        "left_semi",
    )
    failures_df = get_line_failures(failed_batch_lines, checks, [*BATCH_KEY, *columns])
    details_df = join_measured_lookup(
        failures_df,
        failed_tests_df,
        can_broadcast,
        failed_tests_df.columns,
        "left_semi",
    )
    return details_df.select(*BATCH_KEY, "test_category", "test_name", *columns)


def summarize_batch_results(results_df: DataFrame) -> DataFrame:
    """Summarize results per batch. The run status uses the exact error percentage, not the logged one."""
    failed_test = when(verdicts.exceeds_threshold(), col("test_name"))
    return (
        results_df.groupBy(*BATCH_KEY)
        .agg(
            F.max("total_count").alias("total_count"),
            F.count("*").cast("int").alias("tests_run"),
            sort_array(collect_list(failed_test)).alias("failed_tests"),
        )
        .withColumn("validation_status", verdicts.run_status(size("failed_tests") > 0))
    )


def _assign_count_columns(checks: Sequence[Check]) -> list[tuple[str, Check]]:
    """Pair each check with a generated count column name, since test names may contain arbitrary characters."""
    return [(f"_errors_{index}", check) for index, check in enumerate(checks)]


def _require_distinct_names(checks: Sequence[Check]) -> None:
    duplicate_names = sorted(
        name
        for name, count in Counter(check.name for check in checks).items()
        if count > 1
    )
    if duplicate_names:
        raise ValueError(
            f"these tests would overwrite each other's results: {', '.join(duplicate_names)}"
        )

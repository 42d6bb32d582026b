"""Error isolation, so a rule that raises on some batches does not block other rules and batches."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    count,
    lit,
    struct,
    to_json,
    try_to_binary,
    xxhash64,
)

from claimsieve.operators.checks import Check, QueryCheck
from claimsieve.operators.joins import join_lookup, filter_by_keys
from claimsieve.operators.reshape import union_all
from claimsieve.operators.validation import validate
from claimsieve.session import materialize, materialize_with_total
from claimsieve.sources.schemas import BATCH_KEY

logger = logging.getLogger(__name__)

# SQLSTATE codes for data-dependent errors: cardinality violation, invalid value, duplicate map key, user-raised error.
_DATA_ERROR = re.compile(r"SQLSTATE: (?:2[12]\w{3}|23505|P0001)")


def is_rule_error(error: Exception) -> bool:
    """Return whether a rule raised ``error`` on a data value, as opposed to a planning or I/O failure."""
    message = str(error)
    return "FAILED_READ_FILE" not in message and (
        isinstance(error, PythonException) or bool(_DATA_ERROR.search(message))
    )


def validate_with_error_isolation(
    lines: DataFrame, checks: Sequence[Check], batches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate ``batches`` with ``checks`` that raised an error when run together.

    Returns the results of the completed checks, and the batch key and ``test_name`` of each check that raised.

    Bisects the checks to isolate each one that raises, then runs one scan per row-level expression to find
    the affected batches. Batches are bisected only for errors raised outside those expressions, such as in
    a HAVING clause.
    """
    batches = materialize(batches.select(*BATCH_KEY).distinct())
    results = []
    errors = [batches.limit(0).withColumn("test_name", lit(""))]

    def try_validate(check_subset: Sequence[Check], batch_subset: DataFrame) -> bool:
        try:
            results.append(materialize(validate(lines, check_subset, batch_subset)))
        except Exception as error:
            if not is_rule_error(error):
                raise
            return False
        return True

    def bisect_checks(candidates: Sequence[Check]) -> None:
        if len(candidates) > 1:
            query_count = sum(isinstance(check, QueryCheck) for check in candidates)
            split_index = (
                query_count
                if 0 < query_count < len(candidates)
                else len(candidates) // 2
            )
            for check_subset in (candidates[:split_index], candidates[split_index:]):
                if not try_validate(check_subset, batches):
                    bisect_checks(check_subset)
            return
        (check,) = candidates
        logger.warning(
            "%s raises an error on some batches, which get no result for it", check.name
        )
        error_batches = _find_batches_with_rule_errors(
            filter_by_keys(lines, batches, BATCH_KEY), check
        )
        errors.append(error_batches.withColumn("test_name", lit(check.name)))
        bisect_batches(
            check, join_lookup(batches, error_batches, BATCH_KEY, "left_anti")
        )

    def bisect_batches(check: Check, candidates: DataFrame, depth: int = 0) -> None:
        candidates, batch_count = materialize_with_total(candidates, count("*"))
        if (depth and not batch_count) or try_validate([check], candidates):
            return
        if batch_count <= 1:
            errors.append(candidates.withColumn("test_name", lit(check.name)))
            return
        in_first_half = xxhash64(lit(depth), to_json(struct(*BATCH_KEY))) < 0
        for split_condition in (in_first_half, ~in_first_half):
            bisect_batches(check, candidates.filter(split_condition), depth + 1)

    # User-defined queries are the most likely to raise, so isolate them first.
    bisect_checks(sorted(checks, key=lambda check: not isinstance(check, QueryCheck)))
    return union_all(results or [validate(lines.limit(0), checks)]), union_all(errors)


def _find_batches_with_rule_errors(lines: DataFrame, check: Check) -> DataFrame:
    error_dfs = [lines.select(*BATCH_KEY).limit(0)]
    for input_df, expression in check.line_expressions(check.own_lines(lines)):
        try:
            error_dfs.append(
                materialize(
                    input_df.filter(_raises_error(expression))
                    .select(*BATCH_KEY)
                    .distinct()
                )
            )
        except Exception as error:
            # Fall back to bisection if the expression is not row-level or ``_raises_error`` cannot catch its error.
            if not isinstance(error, AnalysisException) and not is_rule_error(error):
                raise
    return union_all(error_dfs).distinct()


def _raises_error(expression: Column) -> Column:
    """Flag rows where ``expression`` raises. Unlike ``try_cast``, ``try_to_binary`` catches errors in its argument."""
    return try_to_binary(
        concat_ws("", expression.cast("string")), lit("utf-8")
    ).isNull()

"""Error percentage and pass/fail status expressions.

A check is compared to its threshold in two ways, which can disagree. The logged ``result_status`` uses the
percentage rounded to two decimal places, while the run status depends on ``exceeds_threshold``, which uses the
exact ratio. For example, 5,004 errors in 100,000 lines at threshold 5 are logged as PASS but still fail the run.

Both use only integer and decimal arithmetic, so ties such as 1.005% are unaffected by floating-point error.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

PASS = "PASS"
FAIL = "FAIL"
SUCCESS = "SUCCESS"


def _rounded_percentage(errors: str, total: str) -> Column:
    return expr(f"((20000 * {errors} + {total}) div (2 * greatest({total}, 1))) * 0.01")


def percentage(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator`` unrounded, or 0 if ``denominator`` is 0."""
    return expr(f"if({denominator} = 0, 0D, 100D * {numerator} / {denominator})")


def error_percentage(errors: str = "error_count", total: str = "total_count") -> Column:
    """Return the error percentage rounded half up to ``decimal(5,2)``, as stored in the log tables.

    Values of 1,000% or more overflow that type and are raised as a rule error. This can only happen when a query
    returns more rows than it reads.
    """
    overflow = expr(
        f"raise_error(printf('%s errors in %s lines are 1,000 percent or more', {errors}, {total}))"
    )
    rounded_pct = _rounded_percentage(errors, total).try_cast("decimal(5,2)")
    return coalesce(
        rounded_pct, when(expr(f"{errors} + {total} is not null"), overflow)
    )


def result_status(
    threshold: Column, errors: str = "error_count", total: str = "total_count"
) -> Column:
    """Return FAIL if the rounded percentage is above ``threshold``, else PASS."""
    return when(_rounded_percentage(errors, total) > threshold, FAIL).otherwise(PASS)


def build_verdict_columns(threshold: Decimal | float) -> dict[str, Column]:
    """Build ``error_percentage`` and ``result_status`` expressions from ``error_count`` and ``total_count``."""
    return {
        "error_percentage": error_percentage(),
        "result_status": result_status(lit(Decimal(str(threshold)))),
    }


def exceeds_threshold() -> Column:
    """Return whether the unrounded error percentage of a check's summary row exceeds its threshold."""
    return expr("100 * error_count > threshold_percentage * greatest(total_count, 1)")


def run_status(failed: Column) -> Column:
    """Return the run log status: FAIL if ``failed`` is true, else SUCCESS."""
    return when(failed, FAIL).otherwise(SUCCESS)

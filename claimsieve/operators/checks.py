"""Data quality check types. Add a type by subclassing :class:`LineCheck` or :class:`BatchCheck`.

Expression arguments accept either a ``Column`` or a Spark SQL string, such as a column name.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce
from operator import and_, or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from claimsieve.functions.values import normalize_for_comparison
from claimsieve.operators import gaps
from claimsieve.operators.batch_sql import PLACEHOLDER, BatchSql
from claimsieve.operators.duplicates import (
    DuplicateKey,
    get_key_columns,
    explode_by_duplicate_key,
)
from claimsieve.operators.lookups import CodeList
from claimsieve.operators.reshape import union_all

Expression = Column | str


def _to_column(expression: Expression | float | Decimal) -> Column:
    return expr(expression) if isinstance(expression, str) else lit(expression)


def _require_list(check: Check, field_name: str) -> None:
    items = getattr(check, field_name)
    if isinstance(items, str) or not items:
        raise ValueError(
            f"{check.name}: {field_name} must be a list with at least one entry"
        )


@dataclass(frozen=True, kw_only=True, eq=False)
class Check(ABC):
    """A named check that fails a batch when its error count exceeds ``threshold`` percent of its line count.

    If ``health_plan`` is set, the check applies only to that plan's batches.
    """

    category: ClassVar[str]
    # Whether a run overwrites the failure log rows recorded under this check's name.
    owns_failure_detail: ClassVar[bool] = True

    name: str
    threshold: Decimal | float
    health_plan: str | None = None

    def own_lines(self, lines: DataFrame) -> DataFrame:
        """Return the lines to which the check applies."""
        return (
            lines
            if self.health_plan is None
            else lines.filter(col("health_plan") == self.health_plan)
        )

    def line_expressions(self, lines: DataFrame) -> Iterable[tuple[DataFrame, Column]]:
        """Return the check's row-level expressions with their inputs, used to find lines that raise an error."""
        return []


class LineCheck(Check):
    """A row-level check that evaluates each line independently. All line checks in a run share one scan."""

    @abstractmethod
    def apply(self, lines: DataFrame) -> tuple[DataFrame, Column]:
        """Return ``lines`` with any helper columns added, and the failure condition."""

    def line_expressions(self, lines: DataFrame) -> Iterable[tuple[DataFrame, Column]]:
        return [self.apply(lines)]


class BatchCheck(Check):
    """A batch-level check that compares lines within a batch."""

    @abstractmethod
    def count_errors(self, lines: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``keys`` and partial ``error_count`` values that sum to each batch's total."""

    @classmethod
    def count_together(
        cls, lines: DataFrame, keys: Sequence[str], checks: Mapping[str, BatchCheck]
    ) -> DataFrame:
        """Count errors for several checks of this type, keyed by output column. Override to share computation."""
        return union_all(
            check.count_errors(check.own_lines(lines), keys).withColumnRenamed(
                "error_count", column
            )
            for column, check in checks.items()
        )


@dataclass(frozen=True, kw_only=True, eq=False)
class NullCheck(LineCheck):
    """Fails a line if all ``columns`` are null. Empty strings are not treated as null."""

    category = "column_null_check"

    columns: Sequence[Expression]

    def __post_init__(self):
        _require_list(self, "columns")

    def apply(self, lines: DataFrame) -> tuple[DataFrame, Column]:
        return lines, reduce(
            and_, (isnull(_to_column(column)) for column in self.columns)
        )


@dataclass(frozen=True, kw_only=True, eq=False)
class ConditionalCheck(LineCheck):
    """Fails a line if ``match`` is in ``values`` and ``check`` satisfies ``condition``.

    ``check`` is a SQL expression such as ``paid - allowed``; ``condition`` is SQL appended to it, such as ``> 0``.
    """

    category = "conditional_value_check"

    match: Expression
    values: Sequence[object]
    check: str
    condition: str
    ignore_case: bool = False

    def __post_init__(self):
        _require_list(self, "values")

    def apply(self, lines: DataFrame) -> tuple[DataFrame, Column]:
        match, values = _to_column(self.match), list(self.values)
        if self.ignore_case:
            match, values = normalize_for_comparison(match), [
                normalize_for_comparison(lit(value)) for value in values
            ]
        # Unlike AND, CASE guarantees that a strict cast in ``check`` is not evaluated on non-matching lines.
        return lines, when(match.isin(values), expr(f"({self.check}) {self.condition}"))


@dataclass(frozen=True, kw_only=True, eq=False)
class LookupCheck(LineCheck):
    """Fails a line if the values of all ``columns`` are missing from ``code_list``."""

    category = "reference_table_check"

    columns: Sequence[Expression]
    code_list: CodeList

    def __post_init__(self):
        _require_list(self, "columns")

    def apply(self, lines: DataFrame) -> tuple[DataFrame, Column]:
        return self.code_list.unlisted(
            lines, [_to_column(column) for column in self.columns]
        )


@dataclass(frozen=True, kw_only=True, eq=False)
class RangeCheck(LineCheck):
    """Fails a line if ``value`` is below ``low`` or above ``high``. Null bounds are ignored."""

    category = "value_range_check"

    value: Expression
    low: Expression | float | Decimal | None = None
    high: Expression | float | Decimal | None = None

    def __post_init__(self):
        if self.low is None and self.high is None:
            raise ValueError(f"{self.name}: give a low bound, a high bound or both")

    def apply(self, lines: DataFrame) -> tuple[DataFrame, Column]:
        value = _to_column(self.value)
        below_min = [] if self.low is None else [value < _to_column(self.low)]
        above_max = [] if self.high is None else [value > _to_column(self.high)]
        return lines, reduce(or_, below_min + above_max)


@dataclass(frozen=True, kw_only=True, eq=False)
class PredicateCheck(LineCheck):
    """Fails a line if the ``fails`` predicate is true. Use for rules that no other check type covers."""

    category = "predicate_check"

    fails: Expression

    def apply(self, lines: DataFrame) -> tuple[DataFrame, Column]:
        return lines, _to_column(self.fails)


@dataclass(frozen=True, kw_only=True, eq=False)
class GapCheck(BatchCheck):
    """Counts gaps in each claim's line numbers. Each gap is one error, regardless of its size."""

    category = "data_integrity_check"

    def count_errors(self, lines: DataFrame, keys: Sequence[str]) -> DataFrame:
        masks = gaps.build_line_number_masks(lines, [*keys, "claim_number"])
        return gaps.compute_partial_gap_counts(masks, keys).withColumnRenamed(
            "gap_count", "error_count"
        )


@dataclass(frozen=True, kw_only=True, eq=False)
class DuplicateCheck(BatchCheck):
    """Counts the values of the key ``columns`` that occur on two or more lines. Nulls compare as equal."""

    category = "client_specific_check"
    owns_failure_detail = False

    columns: Sequence[str]

    def __post_init__(self):
        _require_list(self, "columns")

    def count_errors(self, lines: DataFrame, keys: Sequence[str]) -> DataFrame:
        return self.count_together(lines, keys, {"error_count": self})

    @classmethod
    def count_together(
        cls, lines: DataFrame, keys: Sequence[str], checks: Mapping[str, DuplicateCheck]
    ) -> DataFrame:
        """Count duplicate keys for all ``checks`` with one scan and one shuffle."""
        duplicate_keys = [
            DuplicateKey(
                check.health_plan, [name for name in check.columns if name not in keys]
            )
            for check in checks.values()
        ]
        return (
            explode_by_duplicate_key(lines, duplicate_keys)
            .groupBy(*keys, "key_index", *get_key_columns(duplicate_keys))
            .agg(count("*").alias("_copies"))
            .filter("_copies > 1")
            .selectExpr(
                *keys,
                *(
                    f"bigint(key_index = {index}) as {column}"
                    for index, column in enumerate(checks)
                ),
            )
        )


@dataclass(frozen=True, kw_only=True, eq=False)
class QueryCheck(BatchCheck):
    """Counts the rows that a user-defined ``query`` returns for each batch.

    A SQL query is written for a single batch, referenced as ``{lines}``; ``tables`` are available by name, unfiltered.
    A callable takes the lines of all batches and the batch key column names, and returns error rows with those keys.
    """

    category = "data_integrity_check"

    query: str | Callable[[DataFrame, Sequence[str]], DataFrame]
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self):
        if isinstance(self.query, str) and PLACEHOLDER not in self.query:
            raise ValueError(f"{self.name}: the query must read {PLACEHOLDER}")

    def count_errors(self, lines: DataFrame, keys: Sequence[str]) -> DataFrame:
        if callable(self.query):
            return self.query(self._fenced(lines), keys).select(
                *keys, lit(1).alias("error_count")
            )
        return self.with_error_count(
            lines.groupBy(*keys).count(), lines, keys, "error_count"
        ).drop("count")

    def with_error_count(
        self, batches: DataFrame, lines: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the SQL query's error count as ``output_col`` to ``batches``, which has one row per batch."""
        return BatchSql(
            self.query, self._fenced(lines), keys, self.tables
        ).with_row_count(batches, output_col)

    def line_expressions(self, lines: DataFrame) -> Iterable[tuple[DataFrame, Column]]:
        return (
            []
            if callable(self.query)
            else BatchSql(self.query, lines, ()).line_expressions()
        )

    def _fenced(self, lines: DataFrame) -> DataFrame:
        """Block predicate pushdown so the query's filters cannot raise errors on lines from other batches.

        Spark does not push filters through a sample, and a fraction of 1.0 keeps every line.
        """
        return self.own_lines(lines).sample(1.0, seed=1)

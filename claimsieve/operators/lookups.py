"""Reference code lists, with SQL ``NOT IN`` semantics implemented as a distributed join."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, bool_or, col, expr, isnull, lit, when

from claimsieve.functions.values import normalize_for_comparison
from claimsieve.operators.joins import (
    deduplicate_rows,
    join_lookup,
    join_measured_lookup,
    measure_for_broadcast,
)


@dataclass(eq=False)
class CodeList:
    """A list of valid values backed by a reference table column.

    ``form`` normalizes a line's value to the list's format. ``per`` names additional join keys, present
    in both tables, that scope the list to a group of lines, such as the members of each plan.
    """

    table: DataFrame
    column: str
    form: Callable[[Column], Column] = lambda value: value
    per: Sequence[str] = ()

    def codes(self) -> DataFrame:
        """Return the distinct non-null entries, in a column named ``code``."""
        return deduplicate_rows(
            self.table.select(*self.per, col(self.column).alias("code")).filter(
                "code is not null"
            )
        )

    def ignoring_case(self) -> CodeList:
        """Return a copy of the list that ignores case and trailing spaces when matching."""
        normalized_df = self.table.withColumn(
            self.column, normalize_for_comparison(self.column)
        )
        return CodeList(
            normalized_df,
            self.column,
            lambda value: normalize_for_comparison(self.form(value)),
            self.per,
        )

    def unlisted(
        self, lines: DataFrame, values: Sequence[Column]
    ) -> tuple[DataFrame, Column]:
        """Return ``lines`` joined to the list, and a condition that is true when all ``values`` are missing from it.

        As with ``NOT IN``, the condition is always true for an empty list, and otherwise never true if a value or
        list entry is null. Spark's native ``NOT IN`` is avoided because it broadcasts the list regardless of size.
        """
        if self.per:
            has_null_col = _make_temp_column_name()
            null_flags = self.table.groupBy(*self.per).agg(
                bool_or(isnull(self.column)).alias(has_null_col)
            )
            lines = join_lookup(lines, null_flags, self.per)
            has_null = col(has_null_col)
        elif self._has_null is False:
            has_null = lit(False)
        else:
            return lines, lit(self._has_null is None)

        # Look up each value only on lines where all previous values were missing from the list.
        (codes, can_broadcast), is_missing = self._measured_codes, ~has_null
        for value in values:
            code_col = _make_temp_column_name()
            matched_col = _make_temp_column_name()
            lookup = codes.selectExpr(
                *self.per, f"code as {code_col}", f"true as {matched_col}"
            )
            lines = lines.withColumn(code_col, when(is_missing, self.form(value)))
            lines = join_measured_lookup(
                lines, lookup, can_broadcast, [*self.per, code_col]
            )
            is_missing = expr(f"{code_col} is not null and {matched_col} is null")
        return lines, has_null.isNull() | is_missing

    @cached_property
    def _measured_codes(self) -> tuple[DataFrame, bool]:
        return measure_for_broadcast(self.codes())

    @cached_property
    def _has_null(self) -> bool | None:
        """Whether the list contains a null; ``None`` if the list is empty."""
        first_row = (
            self.table.select(self.column).orderBy(asc_nulls_first(self.column)).head()
        )
        return None if first_row is None else first_row[0] is None


def _make_temp_column_name() -> str:
    return f"_lookup_{uuid.uuid4().hex[:8]}"

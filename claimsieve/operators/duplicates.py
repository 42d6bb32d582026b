"""Duplicate detection with support for plan-specific keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when


class DuplicateKey(NamedTuple):
    """The columns that identify duplicate lines for a health plan, or for all plans if ``health_plan`` is ``None``."""

    health_plan: str | None
    columns: Sequence[str]

    def applies(self) -> Column:
        """Return a condition matching the lines this key applies to."""
        return (
            lit(True)
            if self.health_plan is None
            else col("health_plan") == self.health_plan
        )


def get_key_columns(keys: Sequence[DuplicateKey]) -> list[str]:
    """Return the distinct column names used by ``keys``."""
    return list(dict.fromkeys(name for key in keys for name in key.columns))


def explode_by_duplicate_key(
    lines: DataFrame, keys: Sequence[DuplicateKey]
) -> DataFrame:
    """Return one row per line and applicable key, with the key's position in ``key_index``.

    Columns used only by other keys are nulled, so grouping by :func:`get_key_columns` groups each row by its own key.
    """

    def null_if_unused(name: str) -> Column:
        matching_indexes = [
            index for index, key in enumerate(keys) if name in key.columns
        ]
        return when(col("key_index").isin(matching_indexes), col(name))

    key_indexes = array(*(when(key.applies(), index) for index, key in enumerate(keys)))
    return (
        lines.filter(reduce(or_, (key.applies() for key in keys)))
        .withColumn("key_index", explode(key_indexes))
        .filter("key_index is not null")
        .withColumns({name: null_if_unused(name) for name in get_key_columns(keys)})
    )

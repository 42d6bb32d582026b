"""Exact column profiles computed in a single scan.

Lines are first aggregated to counts per value. This distributes a large batch across the cluster by value,
and map-side aggregation mitigates skew from frequent values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    get,
    lit,
    substring,
    when,
)
from pyspark.sql.types import StructType, TimestampType

from claimsieve.functions.times import format_utc_timestamp
from claimsieve.functions.verdicts import percentage
from claimsieve.operators.joins import filter_by_keys
from claimsieve.operators.reshape import stack, union_all
from claimsieve.sources.inputs import require_columns
from claimsieve.sources.schemas import BATCH_KEY, LONG, build_schema

# Logged minimum and maximum values are truncated to this many characters.
MIN_MAX_VALUE_LENGTH = 30


class UnpivotedColumns:
    """A set of columns unpivoted into rows of ``column_index`` and value.

    To preserve data types and sort order, there is one value column (slot) per data type. Each row populates
    only the slot that matches its source column's type.
    """

    def __init__(self, lines: DataFrame, columns: Sequence[str] | None):
        if isinstance(columns, str) or not columns:
            raise ValueError("give a list of at least one column to profile")
        require_columns(lines, columns)
        self.columns = list(dict.fromkeys(columns))
        self._types = [lines.schema[name].dataType for name in self.columns]
        self.slots = {
            f"value_{index}": data_type
            for index, data_type in enumerate(dict.fromkeys(self._types))
        }

    def unpivot(self, *extra_indexes: int) -> Column:
        """Return a generator that unpivots the columns and adds a null-valued row for each extra index."""
        rows = [
            (
                index,
                *(
                    col(name) if data_type == slot_type else None
                    for slot_type in self.slots.values()
                ),
            )
            for index, (name, data_type) in enumerate(zip(self.columns, self._types))
        ]
        rows += [(index, *(None for _ in self.slots)) for index in extra_indexes]
        return stack(rows, "column_index", *self.slots)

    def count(self, lines: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``line_count`` per ``keys``, column and value, including nulls."""
        unpivoted_df = lines.select(*keys, self.unpivot())
        return unpivoted_df.groupBy(*unpivoted_df.columns).agg(
            F.count("*").alias("line_count")
        )

    def name(self) -> Column:
        """Return the name of a row's source column."""
        return get(lit(self.columns), "column_index")

    def is_null(self) -> Column:
        """Return whether a row's unpivoted value is null."""
        return expr(" and ".join(f"{slot} is null" for slot in self.slots))

    def text(self, prefix: str = "") -> Column:
        """Format the populated slot as a string, reading from the columns named ``<prefix><slot>``."""
        formatted_values = (
            (
                format_utc_timestamp(prefix + slot)
                if data_type == TimestampType()
                else col(prefix + slot).cast("string")
            )
            for slot, data_type in self.slots.items()
        )
        return coalesce(*formatted_values)

    def extremes(self, min_prefix: str = "", max_prefix: str = "") -> list[Column]:
        """Return the ``min_<slot>`` and ``max_<slot>`` aggregates for each slot."""
        return [
            *(F.min(min_prefix + slot).alias(f"min_{slot}") for slot in self.slots),
            *(F.max(max_prefix + slot).alias(f"max_{slot}") for slot in self.slots),
        ]

    def extreme_names(self) -> list[str]:
        """Return the column names produced by :meth:`extremes`."""
        return [f"{stat}_{slot}" for stat in ("min", "max") for slot in self.slots]

    def figures_layout(self) -> StructType:
        """Return the schema of the statistics that :meth:`report` expects."""
        min_max_fields = dict(zip(self.extreme_names(), 2 * list(self.slots.values())))
        return build_schema(
            total_count=LONG, null_count=LONG, distinct_count=LONG, **min_max_fields
        )

    def report(
        self,
        stats_df: DataFrame,
        keys: Sequence[str],
        extreme_length: int = MIN_MAX_VALUE_LENGTH,
    ) -> DataFrame:
        """Format per-column counts and typed min/max values as a profile."""
        return stats_df.select(
            *keys,
            self.name().alias("column_name"),
            "total_count",
            "null_count",
            percentage("null_count", "total_count").alias("null_percentage"),
            "distinct_count",
            substring(self.text("min_"), 1, extreme_length).alias("min_value"),
            substring(self.text("max_"), 1, extreme_length).alias("max_value"),
        )


def profile(
    lines: DataFrame,
    columns: Sequence[str] | None,
    batches_df: DataFrame | None = None,
    keys: Sequence[str] = BATCH_KEY,
    extreme_length: int = MIN_MAX_VALUE_LENGTH,
) -> DataFrame:
    """Return the line count, null count, distinct count, minimum and maximum for each batch and column.

    If ``batches_df`` is given (duplicates allowed), exactly those batches are profiled, and empty ones get
    zero counts. If ``keys`` is empty, the whole table is treated as one batch.
    """
    unpivoted = UnpivotedColumns(lines, columns)
    if batches_df is not None:
        lines = filter_by_keys(lines, batches_df, keys)
    elif not keys:
        batches_df = lines.sparkSession.range(1, numPartitions=1)

    counts_df = unpivoted.count(lines, keys)
    if batches_df is not None:
        column_index_sql = (
            f"explode(sequence(0, {len(unpivoted.columns) - 1})) as column_index"
        )
        counts_df = union_all(
            [
                counts_df,
                batches_df.selectExpr(*keys, column_index_sql, "0 as line_count"),
            ]
        )
    stats_df = counts_df.groupBy(*keys, "column_index").agg(
        F.sum("line_count").alias("total_count"),
        F.sum(when(unpivoted.is_null(), col("line_count")).otherwise(0)).alias(
            "null_count"
        ),
        count_if(~unpivoted.is_null()).alias("distinct_count"),
        *unpivoted.extremes(),
    )
    return unpivoted.report(stats_df, keys, extreme_length)

"""Tree aggregation of sketches, which avoids sending every task's sketch to a single reducer."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    lit,
    when,
    xxhash64,
)

# Number of per-task sketches merged by one reducer. Two levels cover a million tasks.
FAN_IN = 1000

# 2^14 registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Keeps the normalized rank error of a quantile within about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384

# Keeps the count error of a frequent value within about 0.03% of the row count.
MAX_TRACKED_VALUES = 10_000


class MergeableAggregate(NamedTuple):
    """A partial aggregate expression and the function that merges its results."""

    build: Column
    merge: Callable[[str], Column] = F.sum


def sketch_distinct_values(column: str, *scope_columns: str) -> MergeableAggregate:
    """Build an HLL sketch of the distinct combinations of ``scope_columns`` and non-null ``column`` values."""
    # Hash first to support any data type, as well as empty strings, which the sketch would otherwise skip.
    value_hash = when(col(column).isNotNull(), xxhash64(*scope_columns, column))
    return MergeableAggregate(
        hll_sketch_agg(value_hash, DISTINCT_SKETCH_BITS), hll_union_agg
    )


def sketch_quantiles(integer_column: Column) -> MergeableAggregate:
    """Build a KLL quantile sketch of ``integer_column``."""
    return MergeableAggregate(
        kll_sketch_agg_bigint(integer_column, QUANTILE_SKETCH_SIZE),
        lambda name: kll_merge_agg_bigint(name, QUANTILE_SKETCH_SIZE),
    )


def sketch_frequent_values(column: str) -> MergeableAggregate:
    """Build a top-k sketch of the most frequent values of ``column``, cast to string."""
    return MergeableAggregate(
        call_function(
            "approx_top_k_accumulate",
            col(column).cast("string"),
            lit(MAX_TRACKED_VALUES),
        ),
        lambda name: call_function(
            "approx_top_k_combine", name, lit(MAX_TRACKED_VALUES)
        ),
    )


def partition_group() -> Column:
    """Return a grouping key shared by at most ``FAN_IN`` partitions, which splits large groups across reducers."""
    return expr(f"spark_partition_id() div {FAN_IN} as _task_group")


def tree_aggregate(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Group by ``keys`` and compute the named ``aggregates`` using two-level tree aggregation."""
    partial_exprs = (
        aggregate.build.alias(name) for name, aggregate in aggregates.items()
    )
    merge_exprs = (
        aggregate.merge(name).alias(name) for name, aggregate in aggregates.items()
    )
    return (
        rows.groupBy(*keys, partition_group())
        .agg(*partial_exprs)
        .groupBy(*keys)
        .agg(*merge_exprs)
    )

"""Ordered computations over groups of any size.

A plain window sorts a whole group in one task. These functions split each group across partitions instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from claimsieve.session import materialize

POSITIONS_PER_BLOCK = 100_000


def with_running_totals(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's running total, including the current row, and its group total as ``<name>_overall``.

    The ``order`` columns are sorted ascending and must be unique within a group; measures must not be null.
    Summing the constant 1 produces row numbers.
    """
    # Range boundaries are sampled, so materialize to ensure both branches see the same partitions.
    partitioned_df = materialize(
        rows.withColumns(dict(measures))
        .repartitionByRange(*group_keys, *order)
        .withColumn("_slice", spark_partition_id())
    )
    partition_key = struct(*group_keys, "_slice").alias("_part")
    group_window = Window.partitionBy(
        *(f"_part.{name}" for name in group_keys)
    ).orderBy("_part._slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy(partition_key)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "_part",
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"_before_{name}"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(total_window).alias(f"{name}_overall")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.select("*", partition_key)
        .join(offsets_df, "_part")
        .withColumns(
            {
                name: F.sum(name).over(running_window) + col(f"_before_{name}")
                for name in measures
            }
        )
        .drop("_part", "_slice", *(f"_before_{name}" for name in measures))
    )


def with_row_number(
    rows: DataFrame, group_keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_totals(rows, group_keys, order, {name: lit(1)}).drop(
        f"{name}_overall"
    )


def with_preceding_sums(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    length: int,
) -> DataFrame:
    """Add ``<column>_before``, the rolling sum of the previous ``length`` rows (null for a group's first row)."""
    if not 0 < length <= POSITIONS_PER_BLOCK:
        raise ValueError(f"length must be between 1 and {POSITIONS_PER_BLOCK}")
    # Replicate each block's trailing rows into the next block so window frames are complete at the boundary.
    block_id = expr(f"_position div {POSITIONS_PER_BLOCK}")
    target_blocks = sequence(
        block_id, expr(f"(_position + {length}) div {POSITIONS_PER_BLOCK}")
    )
    rolling_window = (
        Window.partitionBy(*group_keys, "_block")
        .orderBy("_position")
        .rowsBetween(-length, -1)
    )
    return (
        with_row_number(rows, group_keys, order, "_position")
        .withColumn("_block", explode(target_blocks))
        .withColumns(
            {f"{name}_before": F.sum(name).over(rolling_window) for name in columns}
        )
        .filter(col("_block") == block_id)
        .drop("_position", "_block")
    )


def discrete_quantile(value: str, rank: str, quantile: Fraction) -> Column:
    """Return an aggregate that selects the value at position ``ceiling(quantile * n)``, without interpolation.

    The input has one row per distinct value, with its cumulative frequency in ``rank``.
    """
    reaches_quantile = f"{rank} > 0 and {rank} * {quantile.denominator} >= {rank}_overall * {quantile.numerator}"
    return F.min(when(expr(reaches_quantile), col(value)))


def get_top_n_per_group(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based row number.

    Spark applies a row-number limit before the shuffle, so each task sends at most ``limit`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return rows.withColumn(name, rank).filter(col(name) <= limit)

"""Helpers for unpivoting columns and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit


def stack(rows: Sequence[Sequence[object]], *column_names: str) -> Column:
    """Expand each input row into multiple output rows. Non-Column values are treated as literals."""
    values = [lit(value) for row in rows for value in row]
    return F.stack(lit(len(rows)), *values).alias(*column_names)


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive ``expr`` in a generator so the optimizer does not inline it into downstream filters."""
    return explode(array(expr))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        result_df = result_df.unionByName(df, allowMissingColumns=True)
    return result_df


def compute_subtotals(
    df: DataFrame, grouping_sets: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate ``df`` once per grouping set, with the set's name in ``group_level``.

    Unlike ``rollup``, an empty grouping set returns a row even when the input is empty.
    """
    return union_all(
        df.groupBy(*keys).agg(*aggregates).select(lit(level).alias("group_level"), "*")
        for level, keys in grouping_sets.items()
    )

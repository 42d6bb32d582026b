"""Gap detection for each claim's ``line_number`` sequence. Null line numbers are ignored.

Sorting within each claim would cause skew by sending all lines of a placeholder claim number to one task.
Instead, line numbers are bucketed into blocks, and only the per-block aggregates are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_or,
    explode,
    expr,
    inline,
    lag,
    posexplode,
    size,
)

# Line numbers per bitmask. With an extra bit for the number preceding the block, the mask fits in a signed long.
MASK_WIDTH = 62
HOME_BLOCK = 0

# Line numbers per sorted array. Nine-digit line numbers produce at most about 30,000 arrays per claim.
ARRAY_WIDTH = 65_536

_PRESENT = "shiftright(mask, 1)"
_PREDECESSOR_PRESENT = f"(mask & {2**MASK_WIDTH - 1})"
_RUN_STARTS = f"({_PRESENT} & ~{_PREDECESSOR_PRESENT})"
_RUN_BREAKS = f"({_PREDECESSOR_PRESENT} & ~{_PRESENT})"

# A claim's gap count is its number of consecutive runs minus one, subtracted in its single home block.
_GAPS = f"bit_count({_RUN_STARTS}) - int(block = {HOME_BLOCK})"


def build_line_number_masks(lines: DataFrame, claim_key: Sequence[str]) -> DataFrame:
    """Aggregate each claim's line numbers into one bitmask per block. Supports streaming DataFrames.

    Every line also contributes to its claim's ``HOME_BLOCK``, so that block always exists, is updated whenever
    the claim changes, and holds the claim's ``lowest`` and ``highest`` line numbers.
    """
    blocks = expr(f"""case
            when line_number >= 0 and line_number + 1 < {MASK_WIDTH} then array({HOME_BLOCK}L)
            when line_number is not null
                then array({HOME_BLOCK}L, floor(line_number / {MASK_WIDTH}), floor((line_number + 1) / {MASK_WIDTH}))
        end""")
    offset = f"line_number + 1 - block * {MASK_WIDTH}"
    bit = expr(
        f"if({offset} between 0 and {MASK_WIDTH}, shiftleft(1L, int({offset})), 0L)"
    )
    return (
        lines.selectExpr(*claim_key, "bigint(line_number) as line_number")
        .withColumn("block", explode(blocks))
        .groupBy(*claim_key, "block")
        .agg(
            bit_or(bit).alias("mask"),
            F.min("line_number").alias("lowest"),
            F.max("line_number").alias("highest"),
        )
    )


def compute_partial_gap_counts(masks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys`` and partial ``gap_count`` values that sum to the total across all claims with those keys."""
    return masks.selectExpr(*keys, f"{_GAPS} as gap_count").filter("gap_count != 0")


def summarize_gaps(masks: DataFrame, claim_key: Sequence[str]) -> DataFrame:
    """Return ``gap_count``, ``missing_lines`` and ``first_missing`` for each claim that has a gap."""
    first_missing_sql = (
        f"block * {MASK_WIDTH} + bit_count(({_RUN_BREAKS} - 1) & ~{_RUN_BREAKS})"
    )
    return (
        masks.groupBy(*claim_key)
        .agg(
            expr(f"sum({_GAPS}) as gap_count"),
            expr(
                f"max(highest) - min(lowest) + 1 - sum(bit_count({_PRESENT})) as missing_lines"
            ),
            expr(
                f"min(if({_RUN_BREAKS} != 0, {first_missing_sql}, null)) as first_missing"
            ),
        )
        .filter("gap_count > 0")
    )


def _get_candidate_line_numbers(
    lines: DataFrame, claim_key: Sequence[str]
) -> DataFrame:
    """Return each claim's distinct line numbers, skipping the common case where the home block rules out gaps."""
    is_contiguous_sql = (
        f"block = {HOME_BLOCK} and highest - lowest + 1 = bit_count({_PRESENT})"
    )
    return (
        build_line_number_masks(lines, claim_key)
        .filter(f"not ({is_contiguous_sql})")
        .withColumn("bit", explode(expr(f"sequence(0, {MASK_WIDTH - 1})")))
        .filter(f"getbit({_PRESENT}, bit) = 1")
        .selectExpr(*claim_key, f"block * {MASK_WIDTH} + bit as line_number")
    )


def _collect_line_numbers(lines: DataFrame, claim_key: Sequence[str]) -> DataFrame:
    block = expr(f"floor(line_number / {ARRAY_WIDTH}) as block")
    sorted_numbers = expr("sort_array(collect_set(bigint(line_number))) as numbers")
    return (
        lines.filter("line_number is not null")
        .groupBy(*claim_key, block)
        .agg(sorted_numbers)
    )


def list_gaps(lines: DataFrame, claim_key: Sequence[str]) -> DataFrame:
    """Return ``line_before``, ``line_after`` and ``missing_lines`` for each gap."""
    blocks = _collect_line_numbers(
        _get_candidate_line_numbers(lines, claim_key), claim_key
    )
    adjacent_pairs = expr("arrays_zip(numbers, slice(numbers, 2, size(numbers)))")
    within_block_pairs = blocks.select(
        *claim_key, inline(adjacent_pairs).alias("line_before", "line_after")
    )
    cross_block_pairs = blocks.select(
        *claim_key,
        lag(array_max("numbers"))
        .over(Window.partitionBy(*claim_key).orderBy("block"))
        .alias("line_before"),
        array_min("numbers").alias("line_after"),
    )
    return (
        within_block_pairs.unionByName(cross_block_pairs)
        .withColumn("missing_lines", expr("line_after - line_before - 1"))
        .filter("missing_lines > 0")
    )


def rank_line_numbers(lines: DataFrame, claim_key: Sequence[str]) -> DataFrame:
    """Return each claim's distinct line numbers with their zero-based ``rank`` in numeric order."""
    blocks = _collect_line_numbers(lines, claim_key)
    preceding_window = (
        Window.partitionBy(*claim_key)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = blocks.select(
        *claim_key,
        "block",
        F.sum(size("numbers")).over(preceding_window).alias("offset"),
    )
    return (
        blocks.join(offsets.filter("offset is not null"), [*claim_key, "block"], "left")
        .select(
            *claim_key, "offset", posexplode("numbers").alias("index", "line_number")
        )
        .select(*claim_key, "line_number", expr("nvl(offset, 0) + index as rank"))
    )

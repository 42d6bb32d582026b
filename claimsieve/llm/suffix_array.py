"""Distributed suffix array and longest common prefix (LCP) array over multiple token sequences.

The input DataFrame has three integer columns: ``place`` is the token's position, contiguous within a sequence;
``end`` is the sequence's exclusive end position; ``token`` is non-negative. A suffix is identified by its ``place``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_if,
    expr,
    floor,
    lead,
    lit,
    monotonically_increasing_id,
    when,
)

from claimsieve.llm.arrays import flag_run_starts, find_runs
from claimsieve.llm.frames import map_groups, store, store_with_total
from claimsieve.operators.ordering import with_row_number

SUFFIXES_PER_BLOCK = 100_000

_END_SENTINEL = -1


@dataclass(frozen=True)
class _PrefixLevel:
    """Lexicographic prefix names assigned in one pass. Each maps to ``parts``, the names of its ``span``-token chunks."""

    names: DataFrame
    span: int


def build_suffix_array(tokens_df: DataFrame, doublings_per_pass: int = 2) -> DataFrame:
    """Return each suffix's 1-based ``rank``, ``place``, first ``token``, and ``lcp`` with the previous suffix by rank.

    Ties between equal suffixes are broken by position. Each pass doubles the sorted prefix length
    ``doublings_per_pass`` times using a single set of shuffles.
    """
    resolved_df, levels = _rank_prefixes(tokens_df, 2**doublings_per_pass)
    ranked_df = store(with_row_number(resolved_df, [], ["path", "place"], "rank"))
    return _with_lcp(ranked_df, levels)


def _rank_prefixes(
    tokens_df: DataFrame, fanout: int
) -> tuple[DataFrame, list[_PrefixLevel]]:
    """Build each suffix's sort key ``path`` from order-preserving names of growing prefixes, until no tie can be broken."""
    part_cols = [f"part_{index}" for index in range(fanout)]
    sequence_window = Window.partitionBy("end").orderBy("place")
    suffixes_df = tokens_df.selectExpr(
        "place", "end", "token as name", "array(token) as path", "true as tied"
    )
    resolved_dfs = []
    levels = []
    remaining_ties = True
    while remaining_ties:
        span = fanout ** len(levels)
        next_names = (
            lead("name", index * span, _END_SENTINEL).over(sequence_window)
            for index in range(1, fanout)
        )
        # A resolved suffix is only needed to extend the prefix of an earlier suffix that is still tied.
        keyed_df = suffixes_df.withColumns(
            dict(
                zip(part_cols, [col("name"), *next_names]),
                needed=F.max("tied").over(sequence_window),
            )
        )
        keyed_df = keyed_df.filter("needed").select(
            "place", "end", *part_cols, when(col("tied"), col("path")).alias("path")
        )
        still_tied = (count("*") > 1) & (
            F.max(col("end") - col("place")) > fanout * span
        )
        prefixes_df = (
            keyed_df.groupBy(*part_cols)
            .agg(still_tied.alias("tied"))
            .orderBy(*part_cols)
        )
        names_df, remaining_ties = store_with_total(
            prefixes_df.withColumn("name", monotonically_increasing_id()),
            count_if("tied"),
        )
        renamed_df = keyed_df.join(names_df, part_cols).drop(*part_cols)
        suffixes_df = store(
            renamed_df.withColumn("path", array_append("path", col("name")))
        )
        resolved_dfs.append(
            suffixes_df.filter("path is not null and not tied").select(
                "place", "end", "path"
            )
        )
        levels.append(
            _PrefixLevel(
                names_df.select("name", array(*part_cols).alias("parts")), span
            )
        )
    return reduce(DataFrame.union, resolved_dfs), levels


def _with_lcp(ranked_df: DataFrame, levels: list[_PrefixLevel]) -> DataFrame:
    """Add ``lcp`` by expanding adjacent suffixes' first mismatched names level by level and summing the matched lengths."""

    def first_mismatch_sql(left: str, right: str) -> str:
        return f"int(array_position(zip_with({left}, {right}, (a, b) -> a != b), true) - 1)"

    adjacent_df = store(
        ranked_df.join(
            ranked_df.selectExpr("rank + 1 as rank", "path as before"), "rank", "left"
        )
        .withColumn("level", expr(f"nvl({first_mismatch_sql('before', 'path')}, 0)"))
        .selectExpr(
            *(
                "rank",
                "place",
                "path[0] as token",
                "if(level < 0, end - place, 0) as lcp",
            ),
            *("get(before, level) as left", "get(path, level) as right", "level"),
        )
    )
    pairs_df = adjacent_df.filter(lit(False)).drop("level")
    for level_number, level in reversed(list(enumerate(levels, 1))):
        pairs_df = pairs_df.union(
            adjacent_df.filter(col("level") == level_number).drop("level")
        )
        for side in ("left", "right"):
            # Pairs that reached the end of a sequence match nothing; give them distinct join keys to avoid skew.
            pairs_df = pairs_df.withColumn(
                side, expr(f"if(`{side}` >= 0, `{side}`, -rank)")
            )
            pairs_df = pairs_df.join(
                level.names.toDF(side, f"{side}_parts"), side, "left"
            )
        pairs_df = pairs_df.withColumn(
            "equal", expr(first_mismatch_sql("left_parts", "right_parts"))
        ).selectExpr(
            *("rank", "place", "token", f"lcp + nvl(equal, 0) * {level.span}L as lcp"),
            *("get(left_parts, equal) as left", "get(right_parts, equal) as right"),
        )
    return (
        adjacent_df.filter("level <= 0")
        .drop("level")
        .union(pairs_df)
        .drop("left", "right")
    )


def find_longest_earlier_matches(suffixes_df: DataFrame) -> DataFrame:
    """Return ``place`` and ``length`` of each suffix's longest prefix that also starts at an earlier position, if any.

    The length is the depth of the suffix's deepest LCP interval with an earlier member. Blocks of the suffix array are
    scanned independently; a second pass compares each block's earliest member of every interval that crosses a boundary.
    """
    schema = "rank long, place long, token long, lcp long, length long"
    within_block_df = store(
        map_groups(
            suffixes_df.groupBy(floor(col("rank") / SUFFIXES_PER_BLOCK)), _scan, schema
        )
    )
    cross_block_df = map_groups(
        within_block_df.filter("lcp is not null").groupBy("token"), _scan, schema
    )
    return (
        within_block_df.union(cross_block_df)
        .filter("length > 0")
        .groupBy("place")
        .agg(F.max("length").alias("length"))
    )


def _scan(block: pa.Table) -> tuple:
    """Compute match lengths within a block. ``lcp`` is recomputed between cross-block candidates and null elsewhere."""
    block = block.sort_by("rank")
    ranks, positions, tokens, lcp = (
        block[name].to_numpy() for name in ("rank", "place", "token", "lcp")
    )
    lcp_to_next = np.append(lcp[1:], np.iinfo(np.int64).max)
    lengths = np.maximum(
        _compute_lcp_with_earlier(positions, lcp),
        _compute_lcp_with_earlier(positions[::-1], lcp_to_next[::-1])[::-1],
    )

    is_candidate = np.zeros(len(positions), bool)
    for boundary_lcp in (
        np.minimum.accumulate(lcp),
        np.minimum.accumulate(lcp_to_next[::-1])[::-1],
    ):
        starts, sizes = find_runs(flag_run_starts(boundary_lcp))
        is_candidate |= (boundary_lcp > 0) & (
            positions == np.repeat(np.minimum.reduceat(positions, starts), sizes)
        )
    candidate_lcp = np.zeros_like(lcp)
    candidate_lcp[is_candidate] = np.minimum.reduceat(
        lcp, np.flatnonzero(np.roll(is_candidate, 1))
    )
    return (
        ranks,
        positions,
        tokens,
        pa.array(candidate_lcp, mask=~is_candidate),
        lengths,
    )


def _compute_lcp_with_earlier(positions: np.ndarray, lcp: np.ndarray) -> list[int]:
    """Return each suffix's LCP with the nearest preceding suffix array entry that has a smaller position."""
    lengths, stack = [], []
    for position, prefix_length in zip(positions.tolist(), lcp.tolist()):
        while stack and stack[-1][0] > position:
            prefix_length = min(prefix_length, stack.pop()[1])
        lengths.append(prefix_length if stack else 0)
        stack.append((position, lengths[-1]))
    return lengths

"""Fuzzy matching of strings against a code list, within an edit distance of 1."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, length, levenshtein


def find_fuzzy_matches(texts_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Return the distinct ``text`` and ``code`` pairs with an edit ``distance`` of 0 or 1.

    Two such strings are equal after deleting at most one character from each, so an equi-join on those
    deletion variants finds every pair without a cross join.
    """
    max_code_length = codes_df.agg(F.max(length("code"))).first()[0] or 0
    candidates_df = texts_df.select("text").filter(
        length("text") <= max_code_length + 1
    )
    return (
        _with_deletion_variants(candidates_df, "text")
        .join(_with_deletion_variants(codes_df.select("code"), "code"), "variant")
        .select(
            "text", "code", levenshtein("text", "code", threshold=1).alias("distance")
        )
        .filter("distance >= 0")
        .distinct()
    )


def _with_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    # Position length + 1 yields the original string. Hashing keeps the join key small; matches are verified later.
    positions_df = df.withColumn(
        "position", explode(expr(f"sequence(1, length({column}) + 1)"))
    )
    variant_sql = f"left({column}, position - 1) || substr({column}, position + 1)"
    return positions_df.selectExpr(column, f"xxhash64({variant_sql}) as variant")

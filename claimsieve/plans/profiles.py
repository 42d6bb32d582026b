"""Exact data profiles that supplement the per-batch profile in the summary log."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, isnull

from claimsieve.functions.values import AMOUNT_COLUMN_ALIASES, to_value_pattern
from claimsieve.functions.verdicts import percentage
from claimsieve.operators.ordering import (
    with_preceding_sums,
    discrete_quantile,
    with_running_totals,
    get_top_n_per_group,
)
from claimsieve.operators.profiling import UnpivotedColumns, profile
from claimsieve.operators.reshape import stack
from claimsieve.plans.standard import PROFILED_COLUMNS
from claimsieve.sources.inputs import read_claims, read_table, require_columns
from claimsieve.sources.schemas import BATCH_KEY

PATTERN_COLUMNS = (
    "claim_line",
    "member_id",
    "service_code",
    "service_paid_amount",
    "primary_diag_code",
)


def profile_all_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile every column of the whole staging table.

    Minimum and maximum are computed on the original data type, then cast to string. Returns one row per column.
    """
    lines = read_table(spark, source, "claim_lines", keep_other_columns=True)
    return profile(lines, lines.columns, keys=[])


def amount_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each health plan's amounts as numbers, since a lexicographic minimum and maximum are misleading.

    Null and unparseable amounts are excluded. The median is exact, and is the lower middle value for an even count.
    """
    group_keys = ["health_plan", "column_name"]
    amounts = stack(
        [(name, col(alias)) for name, alias in AMOUNT_COLUMN_ALIASES.items()],
        "column_name",
        "amount",
    )
    frequencies = (
        read_claims(spark, source)
        .select("health_plan", amounts)
        .groupBy(*group_keys, "amount")
        .agg(count("amount").alias("lines"))
    )
    return (
        with_running_totals(frequencies, group_keys, ["amount"], {"rank": col("lines")})
        .groupBy(*group_keys)
        .agg(
            F.sum("lines").alias("value_count"),
            expr("sum(if(amount = 0, lines, 0)) as zero_count"),
            expr("sum(if(amount < 0, lines, 0)) as negative_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            discrete_quantile("amount", "rank", Fraction(1, 2)).alias("median_amount"),
            expr("sum(amount * lines) as sum_amount"),
        )
        .withColumn("mean_amount", expr("try_divide(double(sum_amount), value_count)"))
    )


def top_column_values(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] = PROFILED_COLUMNS,
    limit: int = 10,
) -> DataFrame:
    """List each health plan's most frequent values per column, to reveal placeholders and inconsistent spellings.

    Ties are broken by ascending value. ``line_share`` is relative to all of the plan's lines, including nulls.
    """
    lines = read_claims(spark, source)
    unpivoted = UnpivotedColumns(lines, columns)
    counts = (
        unpivoted.count(lines, ["health_plan"])
        .filter(~unpivoted.is_null())
        .withColumn("value_text", unpivoted.text())
    )
    top_values = get_top_n_per_group(
        counts,
        ["health_plan", "column_index"],
        [desc("line_count"), "value_text"],
        limit,
        "value_rank",
    )
    return top_values.join(lines.groupBy("health_plan").count(), "health_plan").select(
        "health_plan",
        unpivoted.name().alias("column_name"),
        "value_rank",
        "value_text",
        "line_count",
        expr("line_count / count as line_share"),
    )


def value_patterns(
    spark: SparkSession, source: str, columns: Sequence[str] = PATTERN_COLUMNS
) -> DataFrame:
    """Count the format patterns of identifiers, codes and amounts per health plan, to show which need cleaning.

    In a pattern, 9 is a digit, A an uppercase letter and a a lowercase letter; other characters are unchanged.
    """
    lines = read_claims(spark, source)
    unpivoted = UnpivotedColumns(lines, columns)
    # Aggregate first, so that each pattern is computed once per distinct value rather than once per line.
    counts = (
        unpivoted.count(lines, ["health_plan"])
        .filter(~unpivoted.is_null())
        .withColumn("text", unpivoted.text())
    )
    return counts.groupBy(
        "health_plan",
        unpivoted.name().alias("column_name"),
        to_value_pattern("text").alias("value_pattern"),
    ).agg(
        F.sum("line_count").alias("line_count"),
        count("*").alias("distinct_count"),
        F.min("text").alias("example"),
    )


def profile_drift(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] = PROFILED_COLUMNS,
    baseline_batches: int = 5,
    tolerance: float = 5,
) -> DataFrame:
    """Flag batches whose null rate drifts more than ``tolerance`` percentage points from the health plan's baseline.

    Batches are ordered by first load time, and the baseline pools the lines of the preceding ``baseline_batches``
    batches. A sudden shift often means that the plan changed its extract.
    """
    lines = read_claims(spark, source)
    require_columns(lines, columns)
    batch_stats = lines.groupBy(*BATCH_KEY).agg(
        F.min("loaded_at").alias("first_loaded"),
        count("*").alias("lines"),
        *(count_if(isnull(name)).alias(name) for name in columns),
    )
    load_order = ["first_loaded", "process_id"]
    with_baseline = with_preceding_sums(
        batch_stats, ["health_plan"], load_order, ["lines", *columns], baseline_batches
    )
    count_columns = [(name, col(name), col(f"{name}_before")) for name in columns]
    null_counts = stack(count_columns, "column_name", "nulls", "nulls_before")
    # Cross-multiply as decimals, so that rounding never flags a difference exactly equal to the tolerance.
    difference = "abs(cast(nulls as decimal(18)) * lines_before - cast(nulls_before as decimal(18)) * lines)"
    return with_baseline.select(
        *BATCH_KEY, "lines", "lines_before", null_counts
    ).select(
        *BATCH_KEY,
        "column_name",
        percentage("nulls", "lines").alias("null_percentage"),
        percentage("nulls_before", "lines_before").alias("baseline_percentage"),
        expr(
            f"nvl(100 * {difference} > cast(lines as decimal(18)) * lines_before * {tolerance}, false) as drifted"
        ),
    )

"""Member enrolment status on the date of service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from claimsieve.operators.joins import join_lookup

MEMBER_KEY = ("health_plan", "member_id")

# Sentinel epoch days for open-ended spans; every date falls between them.
OPEN_START, OPEN_END = -(2**40), 2**40


def merge_enrolment_periods(roster: DataFrame) -> DataFrame:
    """Merge each member's overlapping or adjacent enrolment spans into ``periods``, in epoch days.

    The first aggregation keeps one row per member and start date, so group size is bounded by the number
    of distinct dates, however many duplicates the roster contains.
    """
    spans = (
        roster.filter("member_id is not null")
        .groupBy(
            *MEMBER_KEY,
            expr(f"nvl(unix_date(enrolled_from), {OPEN_START}) as first_day"),
        )
        .agg(expr(f"max(nvl(unix_date(enrolled_to), {OPEN_END})) as last_day"))
    )
    member_window = Window.partitionBy(*MEMBER_KEY).orderBy("first_day")
    max_previous_end = F.max("last_day").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # A span that ends before it starts adds no coverage and merges no periods, but its member stays in the output.
    return (
        spans.withColumn("after_break", col("first_day") > max_previous_end + 1)
        .withColumn("period", count_if("after_break").over(member_window))
        .groupBy(*MEMBER_KEY, "period")
        .agg(
            expr(
                "struct(min(first_day) as first_day, max(last_day) as last_day) as days"
            )
        )
        .groupBy(*MEMBER_KEY)
        .agg(
            expr(
                "collect_list(if(days.first_day <= days.last_day, days, null)) as periods"
            )
        )
    )


def with_enrolment(lines: DataFrame, roster: DataFrame) -> DataFrame:
    """Add an ``enrolled`` flag, which is null if the date of service is null or the member is not in the roster."""
    is_covered_sql = "exists(periods, period -> unix_date(dos_from) between period.first_day and period.last_day)"
    return (
        join_lookup(lines, merge_enrolment_periods(roster), MEMBER_KEY)
        .withColumn("enrolled", expr(f"if(dos_from is null, null, {is_covered_sql})"))
        .drop("periods")
    )

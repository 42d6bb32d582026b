"""Streaming jobs that apply the line tests to incoming claim lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, window

from claimsieve.functions.times import to_utc_date
from claimsieve.functions.verdicts import percentage
from claimsieve.operators.validation import (
    VERDICT_COLUMNS,
    count_line_errors,
    fails_any_test,
    flag_failing_lines,
    get_line_failures,
    unpivot_check_counts,
)
from claimsieve.plans.standard import build_line_checks
from claimsieve.session import resolve_output_dir
from claimsieve.sources.inputs import stream_claims
from claimsieve.sources.schemas import (
    BATCH_KEY,
    FAILURE_DETAIL_SCHEMA,
    SUMMARY_LOG_SCHEMA,
    select_fields,
)
from claimsieve.sources.tables import StoredTable
from claimsieve.streaming.runtime import deduplicate_with_counts, run_stream

LINE_TEST_RESULTS_SCHEMA = select_fields(
    SUMMARY_LOG_SCHEMA, [*BATCH_KEY, "test_name", *VERDICT_COLUMNS]
)
FAILING_RECORDS_SCHEMA = select_fields(
    FAILURE_DETAIL_SCHEMA, [*BATCH_KEY, "record_id", "test_name", "test_category"]
)


def stream_line_tests(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Maintain line-test counts and verdicts for each batch. The state holds one row of counts per batch."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/line_test_results"
    table = StoredTable(
        spark, job_dir, LINE_TEST_RESULTS_SCHEMA, [*BATCH_KEY, "test_name"]
    )
    checks = build_line_checks(spark, source)
    results = unpivot_check_counts(
        count_line_errors(stream_claims(spark, source), checks), checks
    )
    run_stream(
        results,
        f"{job_dir}/checkpoint",
        lambda changes, _: table.replace(changes),
        poll_interval,
    )
    return table.read()


def stream_failing_records(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Emit each record once per failed line test, regardless of how often or how late it is reloaded.

    Thresholds are ignored because the table is a feed for record correction.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/failing_records"
    table = StoredTable(spark, job_dir, FAILING_RECORDS_SCHEMA)
    lines = stream_claims(spark, source)
    failures = get_line_failures(
        lines, build_line_checks(spark, source), [*BATCH_KEY, "record_id"]
    )
    run_stream(
        deduplicate_with_counts(failures).filter("is_new"),
        f"{job_dir}/checkpoint",
        table.append,
        poll_interval,
    )
    return table.read()


def stream_weekly_error_rates(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Maintain each health plan's line failure rate over seven-day sliding windows starting at each UTC midnight.

    A line that fails several tests counts once. Lines are assigned to windows by load time, even if they arrive late.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/weekly_error_rates"
    lines, failure_flags = flag_failing_lines(
        stream_claims(spark, source), build_line_checks(spark, source)
    )
    rates = (
        lines.select(
            "health_plan", "loaded_at", fails_any_test(failure_flags).alias("fails")
        )
        .groupBy("health_plan", window("loaded_at", "7 days", "1 day"))
        .agg(count("*").alias("line_count"), count_if("fails").alias("failing_count"))
        .select(
            "health_plan",
            to_utc_date("window.start").alias("period_start"),
            "line_count",
            "failing_count",
            percentage("failing_count", "line_count").alias("failing_percentage"),
        )
    )
    table = StoredTable(spark, job_dir, rates.schema, ["health_plan", "period_start"])
    run_stream(
        rates,
        f"{job_dir}/checkpoint",
        lambda changes, _: table.replace(changes),
        poll_interval,
    )
    return table.read()

"""Streaming ingestion: load claim files, sessionize batches into deliveries, and validate queued batches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, unix_micros

from claimsieve.operators.reshape import union_all
from claimsieve.operators.validation import summarize_batch_results
from claimsieve.operators.worklist import active_entries
from claimsieve.plans.rule_files import load_suite
from claimsieve.plans.runner import Runner, utc_now
from claimsieve.session import materialize, resolve_output_dir
from claimsieve.sources import claim_files
from claimsieve.sources.inputs import read_claims, stream_claims, stream_table
from claimsieve.sources.logs import Logs
from claimsieve.sources.schemas import (
    BATCH_SCHEMA,
    BATCH_KEY,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from claimsieve.sources.tables import StoredTable
from claimsieve.streaming.runtime import run_stream

FILE_DELIVERY_SCHEMA = build_schema(file_name=STRING, received_at=TIMESTAMP)

# Maps each reconciliation count column to the SQL predicate for the lines it counts.
LINE_STATUS_PREDICATES = {
    "header_lines": f"line_no = {claim_files.HEADER_LINE}",
    "accepted_lines": f"line_no != {claim_files.HEADER_LINE} and reject_reason is null",
    "field_count_errors": f"reject_reason = '{claim_files.FIELD_COUNT}'",
    "date_errors": f"reject_reason = '{claim_files.BAD_DATE}'",
}
FILE_RECONCILIATION_SCHEMA = build_schema(
    FILE_DELIVERY_SCHEMA, **dict.fromkeys(LINE_STATUS_PREDICATES, LONG)
)

BATCH_DELIVERIES_SCHEMA = build_schema(
    BATCH_SCHEMA, first_loaded_at=TIMESTAMP, last_loaded_at=TIMESTAMP, line_count=LONG
)

# Profiling status written to the run log for validation-only runs.
NOT_PROFILED = "SKIPPED"


def stream_claim_files(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Stream claim file lines into staging or quarantine and reconcile the line counts of each delivery.

    Returns the number of header, accepted and rejected lines per delivery, with rejections split by reason.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/claim_files"
    staging = StoredTable(
        spark, f"{job_dir}/staged_lines", claim_files.ACCEPTED_LINES_SCHEMA
    )
    quarantine = StoredTable(
        spark, f"{job_dir}/rejected_lines", claim_files.REJECTED_LINES_SCHEMA
    )
    reconciliation = StoredTable(
        spark, f"{job_dir}/accounts", FILE_RECONCILIATION_SCHEMA
    )

    def load_micro_batch(file_lines_df: DataFrame, label: str) -> None:
        parsed_df = claim_files.parse_lines(file_lines_df)
        accepted_df = staging.append(parsed_df.filter("reject_reason is null"), label)
        rejected_df = quarantine.append(
            parsed_df.filter("reject_reason is not null"), label
        )
        # Count the rows read back from storage so the reconciliation verifies what was actually written.
        stored_df = union_all(
            [
                accepted_df,
                rejected_df,
                file_lines_df.filter(LINE_STATUS_PREDICATES["header_lines"]),
            ]
        )
        count_exprs = (
            count_if(expr(predicate)).alias(name)
            for name, predicate in LINE_STATUS_PREDICATES.items()
        )
        reconciliation.append(
            stored_df.groupBy(*FILE_DELIVERY_SCHEMA.names).agg(*count_exprs), label
        )

    run_stream(
        stream_table(spark, source, "claim_file_lines"),
        f"{job_dir}/checkpoint",
        load_micro_batch,
        poll_interval,
    )
    return (
        reconciliation.read()
        .groupBy(*FILE_DELIVERY_SCHEMA.names)
        .agg(*(F.sum(name).alias(name) for name in LINE_STATUS_PREDICATES))
    )


def stream_batch_deliveries(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
    max_pause: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize each batch's lines into deliveries, splitting on load time gaps longer than ``max_pause``.

    New lines are pre-aggregated into time windows too short to contain such a gap, so only one row per batch
    and window is merged with the stored deliveries. A late-arriving line can merge two existing deliveries.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/batch_deliveries"
    table = StoredTable(spark, job_dir, BATCH_DELIVERIES_SCHEMA, BATCH_KEY)
    max_gap_micros = max_pause // timedelta(microseconds=1)

    def upsert_deliveries(lines_df: DataFrame, label: str) -> None:
        if label in table.labels():
            return
        intervals_df = materialize(
            lines_df.groupBy(
                *BATCH_KEY,
                expr(f"unix_micros(loaded_at) div {max_gap_micros // 2} as slot"),
            ).agg(
                F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at"),
                count("*").alias("line_count"),
            )
        )
        stored_df = table.read_matching(intervals_df)
        table.replace(
            _merge_intervals(union_all([intervals_df, stored_df]), max_gap_micros),
            label=label,
        )

    # Select only the required columns, since Spark does not prune those that a micro-batch function leaves unused.
    load_times_df = stream_claims(spark, source).select(*BATCH_KEY, "loaded_at")
    run_stream(load_times_df, f"{job_dir}/checkpoint", upsert_deliveries, poll_interval)
    return table.read()


def _merge_intervals(intervals_df: DataFrame, max_gap_micros: int) -> DataFrame:
    batch_window = Window.partitionBy(*BATCH_KEY).orderBy("first_loaded_at")
    max_previous_end = F.max(unix_micros("last_loaded_at")).over(
        batch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "after_pause",
            unix_micros("first_loaded_at") - max_previous_end > max_gap_micros,
        )
        .withColumn("delivery", count_if("after_pause").over(batch_window))
        .groupBy(*BATCH_KEY, "delivery")
        .agg(
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
            F.sum("line_count").alias("line_count"),
        )
    )


def stream_worklist(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
    rule_file: str | None = None,
) -> DataFrame:
    """Validate batches as their worklist entries arrive, and return each batch's result from the logs.

    One run is logged per active entry. The job does not profile batches or close entries, and its logs are stored
    separately from those of batch runs.
    """
    logs = Logs(spark, f"{resolve_output_dir(spark, output_dir)}/worklist_runs")

    def validate_entries(entries_df: DataFrame, label: str) -> None:
        start_time = utc_now()
        # Reload on every micro-batch to pick up lines, codes and rules added since the stream started.
        suite = load_suite(spark, source, rule_file)
        runner = Runner(
            read_claims(spark, source), logs, suite.checks, model_name=suite.model_name
        )
        runner.log_runs(
            entries_df,
            runner.check(entries_df, runner.log_summary),
            NOT_PROFILED,
            start_time,
            label=label,
        )

    active_entries_df = active_entries(stream_table(spark, source, "worklist"))
    run_stream(
        active_entries_df, f"{logs.folder}/checkpoint", validate_entries, poll_interval
    )
    run_counts_df = (
        logs.run_log.read().groupBy(*BATCH_KEY).agg(count("*").alias("entry_count"))
    )
    return run_counts_df.join(
        summarize_batch_results(logs.summary_log.read()), list(BATCH_KEY)
    ).selectExpr(
        *BATCH_KEY,
        "entry_count",
        "total_count",
        "nullif(array_join(failed_tests, ','), '') as failed_tests",
        "validation_status",
    )

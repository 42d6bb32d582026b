"""Streaming duplicate and gap checks, with no limit on the time between related lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, grouping_id

from claimsieve.functions.verdicts import build_verdict_columns
from claimsieve.operators import gaps
from claimsieve.operators.duplicates import get_key_columns, explode_by_duplicate_key
from claimsieve.operators.reshape import union_all
from claimsieve.operators.validation import VERDICT_COLUMNS
from claimsieve.plans.standard import DUPLICATE_KEYS
from claimsieve.session import materialize, resolve_output_dir
from claimsieve.sources.inputs import stream_claims
from claimsieve.sources.schemas import (
    BATCH_KEY,
    CLAIM_KEY,
    CLAIM_LINES_SCHEMA,
    LONG,
    SUMMARY_LOG_SCHEMA,
    build_schema,
    select_fields,
)
from claimsieve.sources.tables import StoredTable
from claimsieve.streaming.runtime import run_stream

DUPLICATE_KEY = (*BATCH_KEY, *get_key_columns(DUPLICATE_KEYS))
DUPLICATED_KEYS_SCHEMA = build_schema(
    select_fields(CLAIM_LINES_SCHEMA, DUPLICATE_KEY), line_count=LONG
)
DUPLICATE_RESULTS_SCHEMA = select_fields(
    SUMMARY_LOG_SCHEMA, [*BATCH_KEY, *VERDICT_COLUMNS]
)

OPEN_GAPS_SCHEMA = build_schema(
    select_fields(CLAIM_LINES_SCHEMA, CLAIM_KEY),
    gap_count=LONG,
    missing_lines=LONG,
    first_missing=LONG,
)


def stream_duplicate_check(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Maintain each batch's duplicate verdict and duplicated keys, using its health plan's duplicate key.

    The state holds one count per key, so duplicates are detected no matter how far apart they arrive.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/duplicate_check"
    duplicates_table = StoredTable(
        spark,
        f"{job_dir}/keys",
        DUPLICATED_KEYS_SCHEMA,
        DUPLICATE_KEY,
        bucket_by=BATCH_KEY,
    )
    verdicts_table = StoredTable(
        spark, f"{job_dir}/verdicts", DUPLICATE_RESULTS_SCHEMA, BATCH_KEY
    )
    counts = (
        explode_by_duplicate_key(stream_claims(spark, source), DUPLICATE_KEYS)
        .groupingSets([DUPLICATE_KEY, BATCH_KEY], *DUPLICATE_KEY)
        .agg(count("*").alias("line_count"), (grouping_id() != 0).alias("is_total"))
        .filter("is_total or line_count > 1")
    )

    def upsert_micro_batch(changes: DataFrame, _label: str) -> None:
        changes = materialize(changes)
        duplicates_table.replace(changes.filter("not is_total"))
        totals = changes.filter("is_total").selectExpr(
            *BATCH_KEY, "line_count as total_count"
        )
        error_counts = (
            duplicates_table.read_matching(totals)
            .groupBy(*BATCH_KEY)
            .agg(count("*").alias("error_count"))
        )
        metrics = totals.join(error_counts, list(BATCH_KEY), "left").fillna(
            0, ["error_count"]
        )
        verdicts_table.replace(metrics.withColumns(build_verdict_columns(threshold=0)))

    run_stream(counts, f"{job_dir}/checkpoint", upsert_micro_batch, poll_interval)
    return verdicts_table.read()


def stream_open_gaps(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Track claims with missing lines, and delete a claim's entry once any batch fills its gaps.

    The state holds one bitmask per claim and block of line numbers. Spark re-emits a claim's ``HOME_BLOCK`` with
    every new line. Other blocks are rare and are stored in a side table, so only updated claims need to be read.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/open_gaps"
    lines = stream_claims(spark, source).filter("claim_number is not null")
    masks = gaps.build_line_number_masks(lines, CLAIM_KEY)
    overflow_table = StoredTable(
        spark,
        f"{job_dir}/far_blocks",
        masks.schema,
        [*CLAIM_KEY, "block"],
        bucket_by=CLAIM_KEY,
    )
    open_gaps_table = StoredTable(
        spark, f"{job_dir}/claims", OPEN_GAPS_SCHEMA, CLAIM_KEY
    )

    def upsert_micro_batch(changes: DataFrame, _label: str) -> None:
        changes = materialize(changes)
        home_blocks = changes.filter(col("block") == gaps.HOME_BLOCK)
        overflow_table.replace(changes.filter(col("block") != gaps.HOME_BLOCK))
        updated_claims = home_blocks.select(*CLAIM_KEY)
        blocks = union_all([home_blocks, overflow_table.read_matching(updated_claims)])
        stale_gaps = open_gaps_table.read_matching(updated_claims)
        open_gaps_table.replace(gaps.summarize_gaps(blocks, CLAIM_KEY), keys=stale_gaps)

    run_stream(masks, f"{job_dir}/checkpoint", upsert_micro_batch, poll_interval)
    return open_gaps_table.read()

"""Exact column profiles, updated incrementally as claim lines arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from claimsieve.operators.profiling import UnpivotedColumns
from claimsieve.operators.reshape import union_all
from claimsieve.plans.standard import PROFILED_COLUMNS
from claimsieve.session import materialize, resolve_output_dir
from claimsieve.sources.inputs import create_empty_df, stream_claims
from claimsieve.sources.schemas import BATCH_SCHEMA, BATCH_KEY, INT, build_schema
from claimsieve.sources.tables import StoredTable
from claimsieve.streaming.runtime import deduplicate_with_counts, run_stream

# Index of a sentinel column that is always null, so its null count equals the batch's line count.
ALL_LINES = -1


def stream_column_profile(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
    columns: Sequence[str] = PROFILED_COLUMNS,
) -> DataFrame:
    """Incrementally update the column profile of each batch.

    The state store tracks every value seen. Each micro-batch adds its new values to the stored distinct
    counts, so its cost depends on its own size rather than the accumulated size of the claim batches.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/column_profile"
    lines = stream_claims(spark, source)
    unpivoted = UnpivotedColumns(lines, columns)
    key_columns = [*BATCH_KEY, "column_index"]
    counts = deduplicate_with_counts(
        lines.select(*BATCH_KEY, unpivoted.unpivot(ALL_LINES))
    )

    # Also store the typed, untruncated min and max values for comparison with later values.
    passthrough_columns = [*key_columns, *unpivoted.extreme_names()]
    empty_stats = create_empty_df(
        spark,
        build_schema(
            BATCH_SCHEMA, build_schema(column_index=INT), unpivoted.figures_layout()
        ),
    )
    table = StoredTable(
        spark,
        job_dir,
        unpivoted.report(empty_stats, passthrough_columns).schema,
        key_columns,
        bucket_by=BATCH_KEY,
    )

    def upsert_micro_batch(changes: DataFrame, label: str) -> None:
        new_stats = materialize(
            changes.groupBy(*key_columns).agg(
                F.max(when(unpivoted.is_null(), col("line_count")).otherwise(0)).alias(
                    "null_count"
                ),
                count_if(col("is_new") & ~unpivoted.is_null()).alias("distinct_count"),
                *unpivoted.extremes(),
            )
        )
        if label in table.labels():
            return
        total_count = F.max("null_count").over(Window.partitionBy(*BATCH_KEY))
        new_stats = new_stats.withColumn("total_count", total_count).filter(
            col("column_index") != ALL_LINES
        )
        merged_stats = (
            union_all([new_stats, table.read_matching(new_stats)])
            .groupBy(*key_columns)
            .agg(
                F.max("total_count").alias("total_count"),
                F.max("null_count").alias("null_count"),
                F.sum("distinct_count").alias("distinct_count"),
                *unpivoted.extremes("min_", "max_"),
            )
        )
        table.replace(unpivoted.report(merged_stats, passthrough_columns), label=label)

    run_stream(counts, f"{job_dir}/checkpoint", upsert_micro_batch, poll_interval)
    return table.read().drop("column_index", *unpivoted.extreme_names())

"""Shared helpers for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp

from claimsieve.session import STREAM_DEFAULTS, default_settings, releasing_scratch


def run_stream(
    df: DataFrame,
    checkpoint_dir: str,
    write_fn: Callable[[DataFrame, str], object],
    poll_interval: str | None = None,
) -> None:
    """Pass each micro-batch's new or updated rows to ``write_fn``, with a label that is stable across replays.

    ``write_fn`` must evaluate the rows exactly once, since that commits Spark's state, and must be
    idempotent for a given label. Any data it materializes is deleted when it returns.
    """

    def write_micro_batch(changes: DataFrame, batch_id: int) -> None:
        with releasing_scratch(changes.sparkSession):
            write_fn(changes, f"micro-batch-{batch_id}")

    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    with default_settings(df.sparkSession, STREAM_DEFAULTS):
        query = writer.foreachBatch(write_micro_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows, counting occurrences in ``line_count`` and setting ``is_new`` in a row's first micro-batch.

    Unlike ``dropDuplicates``, this uses partial aggregation, so a heavily duplicated row is shuffled only once
    per task. ``is_new`` relies on ``current_timestamp`` being constant within a micro-batch and its replays.
    """
    return (
        df.withColumn("_arrival", current_timestamp())
        .groupBy(*df.columns)
        .agg(
            count("*").alias("line_count"),
            (F.min("_arrival") == F.max("_arrival")).alias("is_new"),
        )
    )

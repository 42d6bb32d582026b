"""Worked examples: general jobs called with a plan, a batch or a time that suits the sample tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from claimsieve.plans import loading, runs, upkeep
from claimsieve.session import new_scratch_path

# The weekly catch-all feed, and the start and end times of one nightly run.
WEEKLY_FEED = {"health_plan": "OrvelaVT", "process_id": "PRC00000001"}
NIGHTLY_SLOT = {
    "started": datetime(2025, 7, 1, 2, 0, tzinfo=timezone.utc),
    "ended": datetime(2025, 7, 1, 2, 30, tzinfo=timezone.utc),
}


def staged_claims(spark: SparkSession, source: str) -> DataFrame:
    """Select the stored lines of one plan."""
    return loading.staged_claims(spark, source, health_plan="TessmirNM")


def run_single_batch(spark: SparkSession, source: str) -> DataFrame:
    """Run only the weekly feed."""
    return runs.run_single_batch(spark, source, **WEEKLY_FEED)


def run_log_append(spark: SparkSession, source: str) -> DataFrame:
    """Log the outcomes of the active entries with the timestamps of a past nightly run."""
    return runs.run_log_append(spark, source, **NIGHTLY_SLOT)


def publish_log_tables(spark: SparkSession, source: str) -> DataFrame:
    """Publish the logs, run the worklist and then the weekly feed, and count the rows visible in the SQL views."""
    output_dir = new_scratch_path(spark, "output")
    upkeep.publish_log_tables(spark, source, output_dir)
    runs.run_worklist(spark, source, output_dir)
    runs.run_single_batch(spark, source, output_dir, **WEEKLY_FEED)
    return upkeep.count_published_rows(spark)


EXAMPLES = {
    job.__name__: job
    for job in (staged_claims, run_single_batch, run_log_append, publish_log_tables)
}

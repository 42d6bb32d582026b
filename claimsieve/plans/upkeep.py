"""Maintenance jobs for the tables stored in ``output_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.sources.logs import Logs
from claimsieve.sources.tables import StoredTable

LOG_DATABASE = "claim_logs"

ROWS_PER_BATCH_SQL = """
    SELECT health_plan, process_id,
        count_if(log = 'summary') AS summary_rows, count_if(log = 'summary' AND status = 'FAIL') AS failed_results,
        count_if(log = 'detail') AS detail_rows,
        count_if(log = 'run') AS run_rows, count_if(log = 'run' AND status = 'FAIL') AS failed_runs
    FROM (
        SELECT health_plan, process_id, 'summary' AS log, result_status AS status FROM {database}.summary_log
        UNION ALL SELECT health_plan, process_id, 'detail', NULL FROM {database}.failure_detail
        UNION ALL SELECT health_plan, process_id, 'run', validation_status FROM {database}.run_log
    )
    GROUP BY health_plan, process_id
"""


def publish_log_tables(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    database: str = LOG_DATABASE,
) -> DataFrame:
    """Publish the summary, failure and run logs as catalog views and return their row counts per batch.

    This only needs to run once: every later job that writes to ``output_dir`` refreshes the views.
    """
    Logs(spark, output_dir, source).publish(database)
    return count_published_rows(spark, database)


def count_published_rows(
    spark: SparkSession, database: str = LOG_DATABASE
) -> DataFrame:
    """Count rows and failures per batch by querying the published log views with plain SQL."""
    return spark.sql(ROWS_PER_BATCH_SQL.format(database=database))


def export_table(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    name: str = "summary_log",
) -> DataFrame:
    """Return the current rows of a stored table, for inspection or export as plain Parquet.

    ``name`` is the table's directory under ``output_dir``, such as ``failure_detail`` or ``quarantine``.
    """
    logs = Logs(spark, output_dir, source)
    if name == "worklist":
        return logs.entries()
    table = (
        getattr(logs, name)
        if name in Logs.TABLES
        else StoredTable.open(spark, f"{logs.folder}/{name}")
    )
    return table.read()


def compact_logs(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Compact fragmented buckets and return the data directories that are no longer referenced.

    Call this between runs. It does not delete anything, since a report may still be reading the old directories.
    """
    logs = Logs(spark, output_dir, source)
    unused_dirs = []
    for table in (getattr(logs, name) for name in Logs.TABLES):
        table.compact()
        unused_dirs += table.unused_folders()
    return spark.createDataFrame(
        [(path,) for path in unused_dirs], "unused_folder string"
    )

"""The worklist and the three log tables that each run updates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from claimsieve.operators import worklist
from claimsieve.operators.joins import join_lookup
from claimsieve.session import resolve_output_dir
from claimsieve.sources.inputs import has_table, read_table
from claimsieve.sources.schemas import (
    BATCH_KEY,
    INPUT_SCHEMAS,
    INT,
    LOG_KEY,
    LONG,
    STRING,
    build_schema,
)
from claimsieve.sources.tables import StoredTable


class Logs:
    """The worklist and logs stored under ``output_dir``, each bucketed by batch.

    A table that has not been written yet is seeded from the table of the same name in ``source``, or starts
    empty if there is none. The source is never modified.
    """

    LOGS = ("summary_log", "failure_detail", "run_log")
    TABLES = ("worklist", *LOGS)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        source: str | None = None,
    ):
        self.spark = spark
        self.folder = resolve_output_dir(spark, output_dir)
        self.source = source

    @cached_property
    def worklist(self) -> StoredTable:
        """The batches to validate, in queue order.

        Private columns track each entry's close count and, for source entries, the source ID and last seen flag.
        """
        table = self._table(
            "worklist",
            ["entry_id", *BATCH_KEY],
            source_id=LONG,
            source_flag=INT,
            closes=INT,
        )
        if table.seed is not None:
            table.seed = worklist.to_initial_entries(table.seed)
        return table

    @cached_property
    def summary_log(self) -> StoredTable:
        """The latest result for each test and profiled column, per batch."""
        return self._table("summary_log", LOG_KEY)

    @cached_property
    def failure_detail(self) -> StoredTable:
        """The failing claim lines for each line-level test logged as FAIL."""
        return self._table("failure_detail", LOG_KEY)

    @cached_property
    def run_log(self) -> StoredTable:
        """An append-only log with one row per batch run."""
        return self._table("run_log", ticket=STRING)

    def entries(self) -> DataFrame:
        """Return the worklist as the next run will see it, including new entries and flag changes from the source."""
        stored_df = self.worklist.read()
        changes_df = self._source_changes()
        if changes_df is None:
            return stored_df
        return join_lookup(
            stored_df, changes_df, ["entry_id"], "left_anti"
        ).unionByName(changes_df.select(*stored_df.columns))

    def follow_source(self) -> None:
        """Upsert the source entries that are new or whose flag has changed since the last sync."""
        changes_df = self._source_changes()
        if changes_df is not None:
            self.worklist.replace(changes_df)

    def publish(self, database: str) -> None:
        """Publish the three logs as views in ``database``. Later writes from any job refresh the views."""
        for name in self.LOGS:
            getattr(self, name).publish(f"{database}.{name}")

    def _source_changes(self) -> DataFrame | None:
        if self.worklist.seed is None or not self.worklist.exists():
            return None
        return worklist.get_entries_to_upsert(
            self.worklist.read(with_private=True), self.worklist.seed
        )

    def _table(
        self, name: str, key: Sequence[str] = (), **private_columns: DataType
    ) -> StoredTable:
        has_seed = self.source is not None and has_table(self.spark, self.source, name)
        seed_df = read_table(self.spark, self.source, name) if has_seed else None
        schema = build_schema(INPUT_SCHEMAS[name], **private_columns)
        return StoredTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            key,
            seed_df,
            BATCH_KEY,
            list(private_columns),
        )

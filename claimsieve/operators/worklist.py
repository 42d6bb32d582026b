"""Operations on the queue of batches pending a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from claimsieve.operators.joins import join_lookup
from claimsieve.operators.ordering import with_row_number
from claimsieve.operators.reshape import union_all
from claimsieve.session import materialize_with_total
from claimsieve.sources.schemas import BATCH_KEY

WAITING, CLOSED = 1, 0
IS_ACTIVE = (
    f"is_active = {WAITING} and health_plan is not null and process_id is not null"
)


def active_entries(worklist_df: DataFrame) -> DataFrame:
    """Return pending entries with a non-null health plan and process ID."""
    return worklist_df.filter(IS_ACTIVE).select("entry_id", *BATCH_KEY)


def with_batch_position(entries_df: DataFrame) -> DataFrame:
    """Add ``batch_position``, the 1-based rank of each batch by its minimum entry ID."""
    batches_df = entries_df.groupBy(*BATCH_KEY).agg(
        F.min("entry_id").alias("first_entry")
    )
    positions_df = with_row_number(
        batches_df, [], ["first_entry"], "batch_position"
    ).drop("first_entry")
    return join_lookup(entries_df, positions_df, BATCH_KEY, "inner")


def close_open_entries(worklist_df: DataFrame) -> DataFrame:
    """Return entries with any flag other than ``CLOSED``, marked as closed and with ``closes`` incremented."""
    open_df = worklist_df.filter(f"is_active is distinct from {CLOSED}")
    return open_df.withColumns({"is_active": lit(CLOSED), "closes": col("closes") + 1})


def build_new_entries(worklist_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Return one pending entry per batch, with IDs starting after the maximum in ``worklist_df``."""
    max_entry_id = worklist_df.agg(F.max("entry_id")).first()[0] or 0
    numbered_df = with_row_number(
        batches_df.select(*BATCH_KEY), [], BATCH_KEY, "entry_id"
    )
    initial_state_exprs = f"{WAITING} as is_active", "0 as closes"
    return numbered_df.selectExpr(
        f"entry_id + {max_entry_id} as entry_id", *BATCH_KEY, *initial_state_exprs
    )


def to_initial_entries(source_df: DataFrame) -> DataFrame:
    """Add the tracking columns to source entries, set to their initial values."""
    return source_df.selectExpr(
        "*", "entry_id as source_id", "is_active as source_flag", "0 as closes"
    )


def get_entries_to_upsert(
    target_df: DataFrame, source_df: DataFrame
) -> DataFrame | None:
    """Return the ``source_df`` entries that are new or whose flag changed, ready to upsert, or ``None`` if none.

    A new entry whose ID is already in use, for example after requeueing, is assigned an ID above the maximum.
    """
    join_key = struct("source_id", *BATCH_KEY).alias("origin")
    existing_df = target_df.select(
        join_key, struct("entry_id", "source_flag", "closes").alias("known")
    )
    joined_df = source_df.select("*", join_key).join(existing_df, "origin", "left")
    changes_df = joined_df.filter(
        "known is null or known.source_flag is distinct from source_flag"
    )
    changes_df, change_count = materialize_with_total(changes_df, count("*"))
    if not change_count:
        return None

    updates_df = changes_df.filter("known is not null").withColumns(
        {name: col("known")[name] for name in ("entry_id", "closes")}
    )
    inserts_df = changes_df.filter("known is null").join(
        target_df.selectExpr("entry_id", "true as in_use"), "entry_id", "left"
    )
    max_entry_id = (
        target_df.select("entry_id")
        .union(source_df.select("entry_id"))
        .agg(F.max("entry_id"))
        .first()[0]
    )
    renumbered_df = with_row_number(
        inserts_df.filter("in_use"), [], ["source_id"], "entry_id"
    )
    upsert_dfs = (
        updates_df,
        inserts_df.filter("in_use is null"),
        renumbered_df.withColumn("entry_id", col("entry_id") + max_entry_id),
    )
    return union_all(df.select(*target_df.columns) for df in upsert_dfs)

"""Integrity reports that list gaps, duplicates and broken references between claim lines for follow-up."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    signum,
    when,
)

from claimsieve.operators import gaps, graphs
from claimsieve.operators.checks import DuplicateCheck
from claimsieve.operators.duplicates import get_key_columns, explode_by_duplicate_key
from claimsieve.operators.joins import join_lookup
from claimsieve.operators.validation import validate
from claimsieve.plans.standard import DUPLICATE_KEYS, PAID, REVERSED
from claimsieve.session import materialize
from claimsieve.sources.inputs import read_claims
from claimsieve.sources.schemas import BATCH_KEY, CLAIM_KEY

RESUBMISSION_KEY = (
    *CLAIM_KEY,
    "claim_line",
    "dos_from",
    "paid_date",
    "service_paid_amount",
)

# Duplicate keys commonly used by plans.
CANDIDATE_KEYS = {
    "same_line": ("claim_number", "claim_line"),
    "same_payment": (
        "claim_number",
        "claim_line",
        "dos_from",
        "paid_date",
        "service_paid_amount",
    ),
    "same_service": ("member_id", "dos_from", "service_code"),
}

# Records represent the same service if they match on either of these keys.
DUPLICATE_SERVICE_KEYS = (
    ("health_plan", "claim_number", "claim_line"),
    ("health_plan", "member_id", "dos_from", "service_code"),
)


def claim_line_gaps(spark: SparkSession, source: str) -> DataFrame:
    """List each gap in a claim's line numbers within a batch, so that the missing lines can be requested.

    A gap is identified by the line numbers on either side. Lines with a null claim number are treated as one claim.
    """
    return gaps.list_gaps(read_claims(spark, source), [*BATCH_KEY, "claim_number"])


def gaps_filled_by_other_batches(spark: SparkSession, source: str) -> DataFrame:
    """Report whether the plan's other batches contain all, some or none of each gap's missing lines.

    The gap is then ``closed``, ``narrowed`` or ``open``; only lines missing from every batch need to be requested.
    """
    lines = read_claims(spark, source).filter("claim_number is not null")
    line_gaps = materialize(gaps.list_gaps(lines, [*BATCH_KEY, "claim_number"]))
    # Rank each claim's line numbers across all batches, so lines inside a gap can be counted by subtracting ranks.
    affected_lines = join_lookup(lines, line_gaps, CLAIM_KEY, "left_semi")
    ranks = materialize(gaps.rank_line_numbers(affected_lines, CLAIM_KEY))
    for boundary in ("before", "after"):
        join_key = [*CLAIM_KEY, f"line_{boundary}"]
        line_gaps = join_lookup(
            line_gaps, ranks.toDF(*join_key, f"rank_{boundary}"), join_key, stored=True
        )
    return line_gaps.withColumn(
        "found_lines", expr("rank_after - rank_before - 1")
    ).selectExpr(
        *BATCH_KEY,
        "claim_number",
        "line_before",
        "line_after",
        "missing_lines",
        "found_lines",
        "case found_lines when missing_lines then 'closed' when 0 then 'open' else 'narrowed' end as gap_state",
    )


def duplicate_claim_keys(spark: SparkSession, source: str) -> DataFrame:
    """List the duplicate keys within each batch, with their counts and record id range.

    Key columns that a plan does not use are null. Fewer records than lines means that a record was loaded twice.
    """
    return (
        explode_by_duplicate_key(read_claims(spark, source), DUPLICATE_KEYS)
        .groupBy(*BATCH_KEY, *get_key_columns(DUPLICATE_KEYS))
        .agg(
            count("*").alias("line_count"),
            count_distinct("record_id").alias("record_count"),
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
        )
        .filter("line_count > 1")
    )


def compare_duplicate_keys(
    spark: SparkSession,
    source: str,
    candidates: Mapping[str, Sequence[str]] = CANDIDATE_KEYS,
) -> DataFrame:
    """Evaluate candidate duplicate keys on every plan's batches, to choose a rule for a plan that has none.

    Reports, per plan and key, how many batches contain duplicates and how many keys repeat within a batch.
    ``worst_percentage`` is the lowest threshold at which all current batches would be logged as PASS.
    """
    checks = [
        DuplicateCheck(name=name, columns=columns, threshold=0)
        for name, columns in candidates.items()
    ]
    return (
        validate(read_claims(spark, source), checks)
        .groupBy("health_plan", col("test_name").alias("key_name"))
        .agg(
            count("*").alias("batch_count"),
            count_if(col("error_count") > 0).alias("affected_batches"),
            F.sum("total_count").alias("line_count"),
            F.sum("error_count").alias("duplicate_count"),
            F.max("error_percentage").alias("worst_percentage"),
        )
    )


def cross_batch_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Find lines that a plan resubmitted in another batch, which the per-batch test cannot detect.

    Lines are matched on claim, line number, dates and paid amount. The first and last process ids are determined
    by load time.
    """
    lines = read_claims(spark, source).filter("claim_number is not null")
    per_batch = lines.groupBy(*RESUBMISSION_KEY, "process_id").agg(
        count("*").alias("lines"),
        F.min("loaded_at").alias("earliest"),
        F.max("loaded_at").alias("latest"),
    )
    return (
        per_batch.groupBy(*RESUBMISSION_KEY)
        .agg(
            count("*").alias("batch_count"),
            F.sum("lines").alias("line_count"),
            expr("min(struct(earliest, process_id)).process_id as first_process_id"),
            expr("max(struct(latest, process_id)).process_id as last_process_id"),
        )
        .filter("batch_count > 1")
    )


def unmatched_reversals(spark: SparkSession, source: str) -> DataFrame:
    """Find amounts that were reversed on a claim line more often than they were paid, across all batches.

    Payments and reversals match on the exact amount, regardless of order. A record loaded twice counts once.
    """
    match_key = [*CLAIM_KEY, "line_number", "amount"]
    status = col("claim_status")
    paid = col("paid")
    lines = read_claims(spark, source).filter(status.isin(*PAID, *REVERSED))
    transactions = (
        lines.filter("claim_number is not null")
        .filter(
            col("line_number").isNotNull()
            & (signum(paid) == when(status.isin(*PAID), 1).otherwise(-1))
        )
        .select(
            *CLAIM_KEY,
            "line_number",
            F.abs(paid).alias("amount"),
            "record_id",
            (paid > 0).alias("is_payment"),
        )
        .distinct()
    )
    return (
        transactions.groupBy(*match_key)
        .agg(
            count_if("is_payment").alias("payment_count"),
            count_if(~col("is_payment")).alias("reversal_count"),
        )
        .withColumn("excess_count", expr("reversal_count - payment_count"))
        .filter("excess_count > 0")
    )


def duplicate_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster records that represent the same service, whether they match directly or transitively.

    Two records of a plan match on the same claim line, or on the same member, service date and service code. The
    cluster id is its minimum record id; unmatched records are excluded.
    """
    edges = graphs.build_edges_by_shared_key(
        read_claims(spark, source), "record_id", DUPLICATE_SERVICE_KEYS
    )
    components = graphs.connected_components(edges)
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return join_lookup(components, clusters, ["component"]).selectExpr(
        "node as record_id", "cluster_id", "cluster_size"
    )


def replacement_chains(spark: SparkSession, source: str) -> DataFrame:
    """Trace each replacement claim back to its original, and classify the chain as complete, broken or a loop.

    A chain is broken if it ends at a claim number that the plan never sent. If a claim's lines reference several
    parent claims, the minimum claim number is used.
    """
    lines = read_claims(spark, source).filter("claim_number is not null")
    edges = (
        lines.filter("replaces_claim_number is not null")
        .groupBy("health_plan", col("claim_number").alias("node"))
        .agg(F.min("replaces_claim_number").alias("parent"))
    )
    chains = graphs.resolve_roots(edges, ["health_plan"])
    root_key = ["health_plan", "root"]
    claims = lines.select("health_plan", col("claim_number").alias("root")).distinct()
    original_claims = claims.join(
        chains.select(*root_key).distinct(), root_key, "left_semi"
    )
    return join_lookup(
        chains, original_claims.withColumn("is_claim", lit(True)), root_key
    ).selectExpr(
        "health_plan",
        "node as claim_number",
        "parent as parent_claim",
        "case when root is null then 'loop' when is_claim then 'complete' else 'broken' end as chain_state",
        "root as root_claim",
        "depth as chain_depth",
    )

"""Approximate jobs that accept a known error in exchange for far less shuffling than the exact jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    rand,
)

from claimsieve.functions.times import to_utc_month
from claimsieve.functions.values import AMOUNT_TYPE, AMOUNT_COLUMN_ALIASES, with_numbers
from claimsieve.functions.verdicts import percentage
from claimsieve.operators import sketches
from claimsieve.operators.joins import join_lookup
from claimsieve.operators.reshape import stack, compute_subtotals
from claimsieve.operators.sketches import MergeableAggregate, tree_aggregate
from claimsieve.operators.validation import validate
from claimsieve.plans.standard import PROFILED_COLUMNS, build_line_checks
from claimsieve.session import resolve_output_dir
from claimsieve.sources.inputs import read_claims, require_columns
from claimsieve.sources.schemas import BATCH_KEY
from claimsieve.sources.tables import StoredTable

PERCENTILES = (1, 25, 50, 75, 99)
PLACEHOLDER_COLUMNS = ("member_id", "claim_number", "service_code", "primary_diag_code")


def approx_column_profile(
    spark: SparkSession, source: str, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Profile each plan's columns with exact line and null counts and an approximate distinct count.

    Only fixed-size sketches are shuffled. The estimates have a standard error of about 1 percent.
    """
    lines = read_claims(spark, source)
    require_columns(lines, columns)
    aggregates = {"total_count": MergeableAggregate(count("*"))}
    for name in columns:
        aggregates[f"nulls_{name}"] = MergeableAggregate(count_if(isnull(name)))
        aggregates[f"values_{name}"] = sketches.sketch_distinct_values(name)
    metrics = [
        (
            name,
            col("total_count"),
            col(f"nulls_{name}"),
            hll_sketch_estimate(f"values_{name}"),
        )
        for name in columns
    ]
    per_column = stack(
        metrics, "column_name", "total_count", "null_count", "distinct_estimate"
    )
    return tree_aggregate(lines, ["health_plan"], aggregates).select(
        "health_plan", per_column
    )


def approx_distinct_rollup(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Store HLL sketches of each batch's members and claims, and roll them up by month, by plan and overall.

    The rollup reads only the stored sketches. A batch is assigned to the month of its earliest load time.
    """
    batch_aggregates = {
        "load_month": MergeableAggregate(to_utc_month(F.min("loaded_at")), F.min),
        "line_count": MergeableAggregate(count("*")),
        "members": sketches.sketch_distinct_values("member_id", "health_plan"),
        "claims": sketches.sketch_distinct_values("claim_number", "health_plan"),
    }
    per_batch = tree_aggregate(read_claims(spark, source), BATCH_KEY, batch_aggregates)
    table = StoredTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/batch_sketches",
        per_batch.schema,
        BATCH_KEY,
    )
    table.replace(per_batch)

    monthly_aggregates = {
        "batch_count": MergeableAggregate(count("*")),
        "line_count": MergeableAggregate(F.sum("line_count")),
        "members": MergeableAggregate(hll_union_agg("members"), hll_union_agg),
        "claims": MergeableAggregate(hll_union_agg("claims"), hll_union_agg),
    }
    return compute_subtotals(
        tree_aggregate(table.read(), ["health_plan", "load_month"], monthly_aggregates),
        {"month": ["health_plan", "load_month"], "plan": ["health_plan"], "all": []},
        expr("nvl(sum(batch_count), 0) as batch_count"),
        expr("nvl(sum(line_count), 0) as line_count"),
        hll_sketch_estimate(hll_union_agg("members")).alias("member_estimate"),
        hll_sketch_estimate(hll_union_agg("claims")).alias("claim_estimate"),
    )


def approx_amount_quantiles(
    spark: SparkSession, source: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate each plan's amount percentiles, as a basis for range checks. Each estimate is an observed amount."""
    # Scale amounts to integer ten-thousandths before sketching; a double would lose precision.
    aggregates = {
        name: sketches.sketch_quantiles(expr(f"bigint({alias} * 10000)"))
        for name, alias in AMOUNT_COLUMN_ALIASES.items()
    }
    ranks = lit([percentile / 100 for percentile in percentiles])
    return (
        tree_aggregate(read_claims(spark, source), ["health_plan"], aggregates)
        .select(
            "health_plan",
            stack(
                [(name, col(name)) for name in AMOUNT_COLUMN_ALIASES],
                "column_name",
                "sketch",
            ),
        )
        .withColumn("value_count", kll_sketch_get_n_bigint("sketch"))
        .filter("value_count > 0")
        .select(
            "*",
            posexplode(kll_sketch_get_quantile_bigint("sketch", ranks)).alias(
                "index", "units"
            ),
        )
        .select(
            "health_plan",
            "column_name",
            get(lit(list(percentiles)), "index").alias("percentile"),
            "value_count",
            expr("units * 0.0001").cast(AMOUNT_TYPE).alias("amount"),
        )
    )


def approx_dominant_values(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] = PLACEHOLDER_COLUMNS,
    min_share: float = 0.0045,
) -> DataFrame:
    """Detect likely placeholders: values estimated to occur in at least ``min_share`` of all rows.

    Only fixed-size sketches are shuffled. The count error is at most about 0.03 percent of the row count.
    """
    min_supported_share = 10 / sketches.MAX_TRACKED_VALUES
    if not min_supported_share <= min_share <= 1:
        raise ValueError(
            f"the sketch can only find shares between {min_supported_share} and 1"
        )
    lines = read_claims(spark, source)
    require_columns(lines, columns)
    aggregates = {
        "total_count": MergeableAggregate(count("*")),
        **{name: sketches.sketch_frequent_values(name) for name in columns},
    }
    # At most 1 / min_share values can qualify; request twice that to allow for null and for sketch error.
    top_k = int(2 / min_share) + 1
    # Group by a constant key so that an empty table yields no rows instead of an unreadable sketch.
    return (
        tree_aggregate(
            lines.withColumn("whole_table", lit(True)), ["whole_table"], aggregates
        )
        .select(
            "total_count",
            stack([(name, col(name)) for name in columns], "column_name", "sketch"),
        )
        .withColumn("frequent", expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .select(
            "column_name",
            inline("frequent").alias("value_text", "count_estimate"),
            "total_count",
        )
        .filter(
            col("value_text").isNotNull()
            & (col("count_estimate") >= col("total_count") * min_share)
        )
    )


def sampled_error_rates(
    spark: SparkSession, source: str, lines_per_plan: int = 5000, seed: int = 7
) -> DataFrame:
    """Estimate each plan's line-test error rates from a uniform sample, as a preview before a full run.

    About ``lines_per_plan`` lines are sampled across each plan's batches; smaller plans are included in full.
    """
    lines = read_claims(spark, source)
    plan_counts = lines.groupBy("health_plan").agg(count("*").alias("plan_lines"))
    # Generate the random value at the scan, where a retried task sees the same rows in the same order.
    # Sampling by row hash would include or exclude all duplicates of a row together.
    lines_with_rand = join_lookup(
        lines.withColumn("draw", rand(seed)), plan_counts, ["health_plan"]
    )
    # Parse the numeric columns again after sampling, so that only the sampled lines incur the cost.
    sample = with_numbers(
        lines_with_rand.filter(col("draw") * col("plan_lines") < lines_per_plan)
    )
    return validate(
        sample, build_line_checks(spark, source), keys=["health_plan", "plan_lines"]
    ).select(
        "health_plan",
        "test_name",
        col("plan_lines").alias("total_count"),
        col("total_count").alias("sample_count"),
        percentage("error_count", "sample_count").alias("estimated_percentage"),
    )

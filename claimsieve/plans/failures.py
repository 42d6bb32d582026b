"""Failure analysis: patterns among failing lines, their financial impact, and test tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    posexplode,
    signum,
    split,
    when,
    xxhash64,
)

from claimsieve.functions import verdicts
from claimsieve.functions.values import AMOUNT_COLUMN_ALIASES
from claimsieve.operators.joins import filter_by_keys
from claimsieve.operators.ordering import get_top_n_per_group
from claimsieve.operators.reshape import stack, compute_subtotals, union_all
from claimsieve.operators.validation import (
    get_failed_test_names,
    fails_any_test,
    flag_failing_lines,
    get_line_failures,
    validate,
)
from claimsieve.plans.standard import MODEL_NAME, build_line_checks
from claimsieve.session import materialize
from claimsieve.sources.inputs import read_claims
from claimsieve.sources.logs import Logs
from claimsieve.sources.schemas import BATCH_KEY

TRIAL_THRESHOLDS = (0, 1, 2, 5, 10, 20)

MATCH_COLUMNS = ("claim_status", "line_of_business", "place_of_service", "bill_type")
SIGN_CONDITIONS = ("< 0", "> 0", "= 0", "!= 0")


def failure_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Measure per plan how often two line tests fail on the same lines, to find shared causes and redundant rules.

    ``overlap`` is the Jaccard index: lines failing both divided by lines failing either. Disjoint pairs are omitted.
    """
    lines, failure_flags = flag_failing_lines(
        read_claims(spark, source), build_line_checks(spark, source)
    )
    # Pre-aggregate lines to the few distinct combinations of failed tests before generating pairs.
    combinations = lines.groupBy(
        "health_plan",
        concat_ws(",", *get_failed_test_names(failure_flags)).alias("tests"),
    ).count()
    pairs = (
        combinations.filter("tests != ''")
        .withColumn("test_a", explode(split("tests", ",")))
        .withColumn("test_b", explode(split("tests", ",")))
        .groupBy("health_plan", "test_a", "test_b")
        .agg(F.sum("count").alias("lines_both"))
    )
    # A test's largest overlap is with itself, so the window maximum is its total count of failing lines.
    per_test_counts = {
        "lines_a": F.max("lines_both").over(
            Window.partitionBy("health_plan", "test_a")
        ),
        "lines_b": F.max("lines_both").over(
            Window.partitionBy("health_plan", "test_b")
        ),
    }
    return (
        pairs.withColumns(per_test_counts)
        .filter("test_a < test_b")
        .selectExpr(
            "health_plan",
            "test_a",
            "test_b",
            "lines_a",
            "lines_b",
            "lines_both",
            "lines_both / (lines_a + lines_b - lines_both) as overlap",
        )
    )


def paid_amount_at_risk(spark: SparkSession, source: str) -> DataFrame:
    """Sum the paid amount on failing lines by plan and line of business, by plan, and overall.

    A line counts once however many line tests it fails. Amounts are absolute, so reversals do not offset payments.
    """
    lines, failure_flags = flag_failing_lines(
        read_claims(spark, source), build_line_checks(spark, source)
    )
    totals = lines.groupBy(
        "health_plan",
        "line_of_business",
        fails_any_test(failure_flags).alias("failing"),
    ).agg(count("*").alias("lines"), F.sum(F.abs("paid")).alias("money"))
    return compute_subtotals(
        totals,
        {
            "business": ["health_plan", "line_of_business"],
            "plan": ["health_plan"],
            "all": [],
        },
        expr("nvl(sum(lines), 0) as line_count"),
        expr("nvl(sum(lines) filter (where failing), 0) as failing_count"),
        expr("nvl(sum(money), 0) as total_amount"),
        expr("nvl(sum(money) filter (where failing), 0) as amount_at_risk"),
    )


def threshold_what_if(
    spark: SparkSession, source: str, thresholds: Sequence[int] = TRIAL_THRESHOLDS
) -> DataFrame:
    """Count the batches per plan that would fail each line test at alternative thresholds, and their failing lines.

    ``detail_rows`` is the number of rows the failure log would hold at that threshold.
    """
    exceeds_threshold = col("error_percentage") > col("threshold")
    return (
        validate(read_claims(spark, source), build_line_checks(spark, source))
        .withColumn("threshold", explode(lit(list(dict.fromkeys(thresholds)))))
        .groupBy("health_plan", "test_name", "threshold")
        .agg(
            count("*").alias("batch_count"),
            count_if(exceeds_threshold).alias("failed_batches"),
            F.sum(when(exceeds_threshold, col("error_count")).otherwise(0)).alias(
                "detail_rows"
            ),
        )
    )


def failure_detail_changes(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Count the records that are still failing, fixed, removed or newly failing compared with the failure log.

    Records are matched by id within their batch, and their current lines are revalidated ignoring thresholds.
    Returns one row per logged batch and line test.
    """
    checks = build_line_checks(spark, source)
    test_names = [check.name for check in checks]
    details = Logs(spark, output_dir, source).failure_detail.read()
    logged_failures = details.filter(
        (col("model_name") == MODEL_NAME) & col("test_name").isin(test_names)
    )
    lines, failure_flags = flag_failing_lines(
        filter_by_keys(read_claims(spark, source), logged_failures, BATCH_KEY), checks
    )

    # A bitmask of tests limits the shuffle to one row per record. ``failing`` is null for a record with no lines.
    failure_mask = sum(
        failure_flags[name].cast("long") * (1 << index)
        for index, name in enumerate(test_names)
    )
    bit_by_test = create_map(
        *(
            lit(item)
            for index, name in enumerate(test_names)
            for item in (name, 1 << index)
        )
    )
    record_key = [*BATCH_KEY, "record_id"]
    records = (
        union_all(
            [
                lines.select(
                    *record_key, failure_mask.alias("failing"), lit(0).alias("logged")
                ),
                logged_failures.select(
                    *record_key, bit_by_test[col("test_name")].alias("logged")
                ),
            ]
        )
        .groupBy(*record_key)
        .agg(bit_or("failing").alias("failing"), bit_or("logged").alias("logged"))
        .filter("logged != 0 or failing != 0")
    )
    return (
        records.select("*", posexplode(lit(test_names)).alias("bit", "test_name"))
        .withColumns(
            {
                "was_logged": expr("getbit(logged, bit) = 1"),
                "fails": expr("getbit(failing, bit) = 1"),
            }
        )
        .filter("was_logged or fails")
        .groupBy(*BATCH_KEY, "test_name")
        .agg(
            expr("count_if(was_logged) as logged_records"),
            expr("count_if(was_logged and fails) as still_failing"),
            expr("count_if(was_logged and not fails) as fixed_records"),
            expr("count_if(was_logged and fails is null) as removed_records"),
            expr("count_if(not was_logged and fails) as newly_failing"),
        )
        .filter("logged_records > 0")
    )


def sample_failure_examples(
    spark: SparkSession, source: str, examples: int = 5, seed: int = 7
) -> DataFrame:
    """Return a deterministic sample of failing records per failed line test and batch, for manual review.

    Every failing record is equally likely to be sampled, even if its line is duplicated.
    """
    lines = read_claims(spark, source)
    checks = build_line_checks(spark, source)
    test_key = [*BATCH_KEY, "test_name"]
    failures = get_line_failures(lines, checks, [*BATCH_KEY, "record_id"])
    records = materialize(failures.groupBy(*test_key, "record_id").count())
    thresholds = create_map(
        *(lit(item) for check in checks for item in (check.name, check.threshold))
    )
    failed_tests = (
        records.groupBy(*test_key)
        .agg(F.sum("count").alias("error_count"), count("*").alias("failing_records"))
        .join(
            lines.groupBy(*BATCH_KEY).agg(count("*").alias("total_count")),
            list(BATCH_KEY),
        )
        .filter(verdicts.result_status(thresholds[col("test_name")]) == verdicts.FAIL)
    )
    hashed_records = records.withColumn(
        "lot", xxhash64(lit(seed), *test_key, "record_id")
    )
    sample = get_top_n_per_group(
        hashed_records, test_key, ["lot", "record_id"], examples, "draw"
    )
    return sample.join(failed_tests, test_key).select(
        *test_key, "draw", "record_id", "failing_records"
    )


def suggest_conditional_rules(
    spark: SparkSession, source: str, min_matches: int = 100, threshold: float = 5
) -> DataFrame:
    """Mine conditions on amounts that are common overall but almost never hold for some value of another column.

    Each result is a conditional check that the current lines would pass at ``threshold`` percent.
    """
    signs = [signum(alias).alias(name) for name, alias in AMOUNT_COLUMN_ALIASES.items()]
    combinations = read_claims(spark, source).groupBy(*MATCH_COLUMNS, *signs).count()
    conditions = [
        (name, sign, expr(f"{name} {sign}"))
        for name in AMOUNT_COLUMN_ALIASES
        for sign in SIGN_CONDITIONS
    ]
    condition_key = ["check_column", "check_condition"]
    outcomes = combinations.select(
        "*", stack(conditions, *condition_key, "holds")
    ).filter("holds is not null")

    counts = (
        F.sum("count").alias("match_count"),
        expr("sum(if(holds, count, 0)) as error_count"),
    )
    exceeds_threshold = expr(f"100 * error_count > {threshold} * match_count")
    # Safe to broadcast: at most one row per amount column and condition, regardless of data size.
    frequent_conditions = broadcast(
        outcomes.groupBy(*condition_key).agg(*counts).filter(exceeds_threshold)
    )
    return (
        outcomes.select(
            "*",
            stack(
                [(name, col(name)) for name in MATCH_COLUMNS],
                "match_column",
                "match_value",
            ),
        )
        .filter("match_value is not null")
        .groupBy("match_column", "match_value", *condition_key)
        .agg(*counts)
        .filter((col("match_count") >= min_matches) & ~exceeds_threshold)
        .join(frequent_conditions, condition_key, "left_semi")
        .select(
            "match_column", "match_value", *condition_key, "match_count", "error_count"
        )
    )

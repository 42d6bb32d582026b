"""Read-only reports on the logs of earlier runs. They do not scan claim lines.

Logs are read from the runs' ``output_dir`` if given, and from ``source`` otherwise.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from claimsieve.functions.times import to_utc_month
from claimsieve.functions.verdicts import FAIL, PASS, percentage
from claimsieve.operators.checks import ConditionalCheck, LookupCheck, NullCheck
from claimsieve.operators.ordering import discrete_quantile, with_running_totals
from claimsieve.operators.reshape import union_all
from claimsieve.operators.worklist import CLOSED, WAITING
from claimsieve.plans.rule_files import load_suite
from claimsieve.plans.standard import MODEL_NAME, PROFILE_PREFIX
from claimsieve.sources.logs import Logs
from claimsieve.sources.schemas import BATCH_KEY, LOG_KEY

CATEGORIES_WITH_DETAIL = tuple(
    cls.category for cls in (NullCheck, ConditionalCheck, LookupCheck)
)

PLAN_TEST = ("health_plan", "test_name")


def read_current_summaries(logs: Logs) -> DataFrame:
    """Read the summary log, filtered to the standard model."""
    return logs.summary_log.read().filter(col("model_name") == MODEL_NAME)


def _read_logged_verdicts(logs: Logs) -> DataFrame:
    status = col("result_status")
    return (
        read_current_summaries(logs)
        .filter(status.isin(PASS, FAIL))
        .withColumn("failed", status == FAIL)
    )


def _get_last_run_times(logs: Logs) -> DataFrame:
    return (
        logs.run_log.read()
        .groupBy(*BATCH_KEY)
        .agg(F.max("run_start_time").alias("last_run"))
    )


def log_reconciliation(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Find the log keys where interrupted or concurrent runs left the summary and failure logs inconsistent.

    Each key should have one summary row. For a failed line test, the number of detail rows should equal that
    row's error count.
    """
    has_detail = (col("result_status") == FAIL) & col("test_category").isin(
        *CATEGORIES_WITH_DETAIL
    )
    expected_detail_count = coalesce(when(has_detail, col("error_count")), lit(0))
    logs = Logs(spark, output_dir, source)
    summaries = logs.summary_log.read().select(
        *LOG_KEY, expected_detail_count.alias("promised")
    )
    details = logs.failure_detail.read().select(*LOG_KEY)
    problem_sql = """case
        when summary_rows = 0 then 'no_summary'
        when summary_rows > 1 then 'repeated_summary'
        when detail_rows < expected_rows then 'missing_detail'
        when detail_rows > expected_rows then 'surplus_detail'
    end"""
    return (
        union_all([summaries, details])
        .groupBy(*LOG_KEY)
        .agg(
            count("promised").alias("summary_rows"),
            count_if(isnull("promised")).alias("detail_rows"),
            expr("if(count(promised) = 1, max(promised), null) as expected_rows"),
        )
        .withColumn("problem", expr(problem_sql))
        .filter("problem is not null")
    )


def incomplete_runs(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    rule_file: str | None = None,
) -> DataFrame:
    """Find closed batches that have no complete run in the logs and will not be checked again.

    ``problem`` is the first that applies: ``no_run`` in the run log, ``profiling_failed`` in the last run, or
    ``missing_results`` in the summary log. Batches that predate a newly added test show ``missing_results``.
    """
    logs = Logs(spark, output_dir, source)
    suite = load_suite(spark, source, rule_file)
    plan_by_test = {PROFILE_PREFIX + column: None for column in suite.profiled_columns}
    plan_by_test |= {check.name: check.health_plan for check in suite.checks}
    results = logs.summary_log.read().filter(
        (col("model_name") == suite.model_name) & col("test_name").isin(*plan_by_test)
    )
    entries = logs.entries().filter(
        "health_plan is not null and process_id is not null"
    )
    closed_batches = (
        union_all([entries, results, logs.run_log.read()])
        .groupBy(*BATCH_KEY)
        .agg(
            expr(
                f"bool_or(is_active = {CLOSED}) and not bool_or(is_active = {WAITING}) as is_closed"
            ),
            expr(
                f"max(struct(run_start_time as start, profiling_status = '{FAIL}' as unprofiled)) as run"
            ),
            collect_set("test_name").alias("logged"),
        )
        .filter("is_closed")
    )
    expected_tests = (
        lit(name) if plan is None else when(col("health_plan") == plan, name)
        for name, plan in sorted(plan_by_test.items())
    )
    problem_sql = """case
        when run.start is null then 'no_run'
        when run.unprofiled then 'profiling_failed'
        when size(missing) > 0 then 'missing_results'
    end"""
    return (
        closed_batches.withColumn(
            "missing", array_except(array_compact(array(*expected_tests)), "logged")
        )
        .selectExpr(
            *BATCH_KEY,
            f"{problem_sql} as problem",
            "run.start as last_run",
            "size(missing) as missing_count",
            "nullif(array_join(missing, ','), '') as missing_results",
        )
        .filter("problem is not null")
    )


def monthly_scorecard(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each plan's failed batches and errors by test and month of the batch's last run, for a dashboard.

    Results are deduplicated by keeping the worst one. Batches without a run have a null month.
    """
    logs = Logs(spark, output_dir, source)
    worst_results = (
        _read_logged_verdicts(logs)
        .filter("error_count is not null")
        .groupBy(*BATCH_KEY, "test_name")
        .agg(expr("max(struct(failed, error_count, total_count)) as worst"))
    )
    return (
        worst_results.join(_get_last_run_times(logs), list(BATCH_KEY), "left")
        .groupBy(
            "health_plan", to_utc_month("last_run").alias("run_month"), "test_name"
        )
        .agg(
            count("*").alias("batch_count"),
            count_if("worst.failed").alias("failed_batches"),
            F.sum("worst.total_count").alias("total_count"),
            F.sum("worst.error_count").alias("error_count"),
        )
        .withColumn("error_percentage", percentage("error_count", "total_count"))
    )


def failure_streak_alerts(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    min_batches: int = 3,
) -> DataFrame:
    """Report every streak in which a plan failed the same test in at least ``min_batches`` consecutive batches.

    Batches are ordered by their last run. A streak is ``ongoing`` if no batch has passed the test since.
    """
    logs = Logs(spark, output_dir, source)
    results = (
        _read_logged_verdicts(logs)
        .groupBy(*BATCH_KEY, "test_name")
        .agg(bool_or("failed").alias("failed"))
        .join(_get_last_run_times(logs), list(BATCH_KEY))
    )
    # Gaps and islands: the running count of passed batches identifies the streak a failed batch belongs to.
    with_pass_counts = with_running_totals(
        results,
        PLAN_TEST,
        ["last_run", "process_id"],
        {"passes": expr("int(not failed)")},
    )
    sort_key = struct("last_run", "process_id")
    return (
        with_pass_counts.filter("failed")
        .groupBy(*PLAN_TEST, "passes", "passes_overall")
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            count("*").alias("batch_count"),
        )
        .filter(col("batch_count") >= min_batches)
        .selectExpr(
            *PLAN_TEST,
            "first.process_id as first_process_id",
            "last.process_id as last_process_id",
            "first.last_run as first_run",
            "last.last_run as last_run",
            "batch_count",
            "passes = passes_overall as ongoing",
        )
    )


def run_durations(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Report run counts, failure counts and duration statistics per plan and month.

    Runs that end before they start are counted but have no duration.
    """
    group_key = ["health_plan", "run_month"]
    duration_micros = "unix_micros(run_end_time) - unix_micros(run_start_time)"
    logs = Logs(spark, output_dir, source)
    by_duration = (
        logs.run_log.read()
        .distinct()
        .groupBy(
            "health_plan",
            to_utc_month("run_start_time").alias("run_month"),
            expr(
                f"if({duration_micros} >= 0, ({duration_micros}) div 1000000, null) as seconds"
            ),
        )
        .agg(
            count("*").alias("runs"),
            count_if(col("profiling_status") == FAIL).alias("profiling_failures"),
            count_if(col("validation_status") == FAIL).alias("validation_failures"),
        )
    )
    return (
        with_running_totals(
            by_duration,
            group_key,
            ["seconds"],
            {"rank": expr("if(seconds is null, 0, runs)")},
        )
        .groupBy(*group_key)
        .agg(
            F.sum("runs").alias("run_count"),
            F.sum("profiling_failures").alias("profiling_failures"),
            F.sum("validation_failures").alias("validation_failures"),
            expr("sum(if(seconds is null, runs, 0)) as backward_runs"),
            discrete_quantile("seconds", "rank", Fraction(1, 2)).alias(
                "median_seconds"
            ),
            discrete_quantile("seconds", "rank", Fraction(95, 100)).alias(
                "p95_seconds"
            ),
            F.max("seconds").alias("max_seconds"),
        )
    )


def suggest_thresholds(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    passing_share: Fraction = Fraction(9, 10),
    min_batches: int = 5,
) -> DataFrame:
    """Suggest, per plan and test, the lowest threshold at which ``passing_share`` of the logged batches pass.

    Empty batches are excluded, and a test needs at least ``min_batches`` logged batches. The suggestion is always
    an observed error percentage.
    """
    frequencies = (
        read_current_summaries(Logs(spark, output_dir, source))
        .filter("total_count > 0 and error_percentage is not null")
        .groupBy(*BATCH_KEY, "test_name")
        .agg(
            F.max("error_percentage").alias("figure"),
            F.max("threshold_percentage").alias("threshold"),
        )
        .groupBy(*PLAN_TEST, "figure")
        .agg(count("*").alias("batches"), F.max("threshold").alias("threshold"))
    )
    # A plain window is safe: five-digit precision allows under 200,000 distinct percentages at any batch count.
    test_window = Window.partitionBy(*PLAN_TEST)
    ranked = frequencies.withColumns(
        {
            "rank": F.sum("batches").over(test_window.orderBy("figure")),
            "rank_overall": F.sum("batches").over(test_window),
        }
    )
    return (
        ranked.groupBy(*PLAN_TEST)
        .agg(
            F.sum("batches").alias("batch_count"),
            discrete_quantile("figure", "rank", passing_share).alias(
                "suggested_threshold"
            ),
            (F.sum("batches") - discrete_quantile("rank", "rank", passing_share)).alias(
                "would_fail"
            ),
            F.max("threshold").alias("current_threshold"),
        )
        .filter(col("batch_count") >= min_batches)
    )

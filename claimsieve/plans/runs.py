"""Jobs that run batches and maintain the worklist and logs.

Each job reads its tables from ``output_dir`` if they exist there, and falls back to ``source``. Jobs
that take a ``rule_file`` use its tests and profiled columns instead of the standard ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from claimsieve.functions import verdicts
from claimsieve.operators import worklist
from claimsieve.operators.joins import join_lookup
from claimsieve.operators.ordering import with_running_totals
from claimsieve.operators.reshape import union_all
from claimsieve.plans.batch_checks import build_sql_check
from claimsieve.plans.rule_files import load_suite
from claimsieve.plans.runner import Runner, utc_now
from claimsieve.plans.standard import PROFILED_COLUMNS, build_line_checks
from claimsieve.session import materialize, resolve_output_dir
from claimsieve.sources.inputs import read_claims
from claimsieve.sources.logs import Logs
from claimsieve.sources.schemas import BATCH_KEY

# A strict rule that raises an error on an unparseable line number instead of skipping it.
HIGH_LINE_NUMBERS_SQL = """
    SELECT * FROM {lines}
    WHERE CASE WHEN claim_line IS NOT NULL
        THEN nvl(line_number, raise_error('unreadable line number ' || claim_line)) > 50 END
"""


def create_runner(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    rule_file: str | None = None,
    health_plan: str | None = None,
    process_id: str | None = None,
) -> Runner:
    """Create a runner for the claim lines in ``source``, optionally filtered by health plan and process."""
    suite = load_suite(spark, source, rule_file)
    lines = read_claims(spark, source, health_plan, process_id)
    return Runner(
        lines,
        Logs(spark, output_dir, source),
        suite.checks,
        suite.profiled_columns,
        suite.model_name,
    )


def run_worklist(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    rule_file: str | None = None,
    batches_per_wave: int | None = None,
) -> DataFrame:
    """Profile and validate every active worklist entry, write all three logs, and close the entries.

    Returns one row per entry with its line count, tests run and failed, and both statuses. A rerun with
    the same ``output_dir`` processes new entries and any that an interrupted run left active.
    """
    return create_runner(spark, source, output_dir, rule_file).run_worklist(
        batches_per_wave
    )


def contain_rule_errors(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    name: str = "High_LineNumber_Check",
    query: str = HIGH_LINE_NUMBERS_SQL,
    threshold: float = 0,
) -> DataFrame:
    """Run the worklist with an extra SQL rule and report per entry whether it passed, failed or raised an error.

    If the rule raises on a batch, that batch's run fails and the rule logs nothing. All other results are
    still logged, and the entry is closed.
    """
    runner = create_runner(spark, source, output_dir)
    runner.checks = [
        *runner.checks,
        build_sql_check(spark, source, name, threshold, query),
    ]
    outcomes, _, (results, _) = runner.run(runner.pin_active_entries()[0])
    rule_results = results.filter(col("test_name") == name)
    rule_results = rule_results.select(
        *BATCH_KEY, "error_count", verdicts.exceeds_threshold().alias("fails")
    )
    return join_lookup(outcomes, rule_results, BATCH_KEY).selectExpr(
        "entry_id",
        *BATCH_KEY,
        f"case when fails then '{verdicts.FAIL}' when not fails then '{verdicts.PASS}' else 'ERROR' end as rule_status",
        "error_count",
        "tests_run as tests_logged",
        "tests_failed - int(fails is true) as standard_failed",
        "profiling_status",
        "validation_status",
    )


def run_single_batch(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    rule_file: str | None = None,
    *,
    health_plan: str,
    process_id: str,
) -> DataFrame:
    """Run one batch, whether or not it is queued, and return the summary rows written.

    The batch is profiled, validated, logged and closed like any worklist batch. Each call logs a separate run.
    """
    if not health_plan or not process_id:
        raise ValueError("a batch needs both a health plan and a process")
    batch = spark.sql(
        "SELECT ? AS health_plan, ? AS process_id", args=[health_plan, process_id]
    )
    return (
        create_runner(spark, source, output_dir, rule_file, health_plan, process_id)
        .run(batch)
        .summary
    )


def validate_active_batches(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    rule_file: str | None = None,
) -> DataFrame:
    """Run the tests on every active batch, update the summary and failure logs, and return the results.

    This is only the validation step of a run: it does not write to the run log or close any entries.
    """
    runner = create_runner(spark, source, output_dir, rule_file)
    validation = runner.check(runner.active_entries(), runner.log_summary)
    runner.log_failing_lines(validation)
    return validation.results


def profile_active_batches(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    columns: Sequence[str] | None = PROFILED_COLUMNS,
) -> DataFrame:
    """Profile ``columns`` of every active batch, update the summary log, and return the profile rows.

    This is only the profiling step of a run. A missing column list or an unknown column raises an error.
    """
    runner = Runner(
        read_claims(spark, source),
        Logs(spark, output_dir, source),
        profiled_columns=columns,
    )
    return runner.log_summary(runner.profile(runner.active_entries()))


def failure_detail_of_run(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the failing lines of every line-level test that an active batch fails, for remediation.

    They are written to ``handover/failure_detail``, which is separate from the failure log and excludes its history.
    """
    output_path = resolve_output_dir(spark, output_dir)
    runner = Runner(
        read_claims(spark, source),
        Logs(spark, f"{output_path}/handover"),
        build_line_checks(spark, source),
    )
    return runner.log_failing_lines(
        runner.check(
            Logs(spark, output_path, source).entries().filter(worklist.IS_ACTIVE)
        )
    )


def summary_log_upsert(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    rule_file: str | None = None,
) -> DataFrame:
    """Upsert the test and profile results of all active batches into the summary log and return the whole log.

    The write is atomic: the log gets either all of the new rows or none.
    """
    runner = create_runner(spark, source, output_dir, rule_file)
    entries = runner.active_entries()
    runner.log_summary(
        union_all([runner.check(entries).results, runner.profile(entries)])
    )
    return runner.logs.summary_log.read()


def failure_detail_upsert(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    rule_file: str | None = None,
) -> DataFrame:
    """Upsert the failing lines of all active batches into the failure log and return the whole log.

    Previously logged lines are deleted for tests that now pass.
    """
    runner = create_runner(spark, source, output_dir, rule_file)
    runner.log_failing_lines(runner.check(runner.active_entries()))
    return runner.logs.failure_detail.read()


def run_log_append(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    started: datetime | None = None,
    ended: datetime | None = None,
) -> DataFrame:
    """Validate every active entry, append its outcome to the run log, and return the whole log.

    ``started`` and ``ended`` default to the actual start and end times.
    """
    started = started or utc_now()
    runner = create_runner(spark, source, output_dir)
    entries = runner.active_entries()
    runner.log_runs(entries, runner.check(entries), verdicts.SUCCESS, started, ended)
    return runner.logs.run_log.read()


def worklist_close(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Close every entry of every active batch, regardless of the entry's flag, and return the whole worklist."""
    logs = Logs(spark, output_dir, source)
    logs.follow_source()
    table = logs.worklist
    active_entries = worklist.active_entries(table.read())
    table.replace(
        worklist.close_open_entries(
            table.read_matching(active_entries, with_private=True)
        )
    )
    return table.read()


def worklist_queue(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """List the active entries with their queue position, line count and the number of lines queued ahead."""
    entries = worklist.active_entries(Logs(spark, output_dir, source).entries())
    line_counts = (
        read_claims(spark, source)
        .groupBy(*BATCH_KEY)
        .agg(count("*").alias("line_count"))
    )
    batches = (
        union_all([entries, line_counts])
        .groupBy(*BATCH_KEY)
        .agg(
            F.min("entry_id").alias("first_entry"),
            expr("nvl(sum(line_count), 0) as line_count"),
        )
        .filter("first_entry is not null")
    )
    entries_with_counts = join_lookup(entries, batches, BATCH_KEY, "inner")
    queue = with_running_totals(
        entries_with_counts,
        [],
        ["entry_id"],
        {"queue_position": lit(1), "lines_so_far": col("line_count")},
    )
    return queue.selectExpr(
        "entry_id",
        "queue_position",
        *BATCH_KEY,
        "line_count",
        "entry_id > first_entry as is_repeat",
        "lines_so_far - line_count as lines_ahead",
    )


def requeue_batches(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Enqueue and return the batches that have never run or that received lines after their last run started.

    Batches that are already queued are skipped, so the job is idempotent.
    """
    logs = Logs(spark, output_dir, source)
    logs.follow_source()
    lines = read_claims(spark, source)
    entries = logs.worklist.read()
    load_stats = lines.groupBy(*BATCH_KEY).agg(
        count("*").alias("lines"), F.max("loaded_at").alias("last_loaded_at")
    )
    batches_to_queue = materialize(
        union_all([load_stats, logs.run_log.read(), worklist.active_entries(entries)])
        .groupBy(*BATCH_KEY)
        .agg(
            F.max("lines").alias("lines"),
            F.max("last_loaded_at").alias("last_loaded_at"),
            F.max("run_start_time").alias("last_run_start"),
            count("entry_id").alias("waiting_entries"),
        )
        .filter(
            "lines > 0 and waiting_entries = 0 and (last_run_start is null or last_loaded_at > last_run_start)"
        )
    )
    logs.worklist.append(worklist.build_new_entries(entries, batches_to_queue))

    # Join only the batches with late-arriving lines, rather than every batch that has ever run.
    rerun_batches = batches_to_queue.filter("last_run_start is not null").select(
        *BATCH_KEY, "last_run_start"
    )
    late_lines = join_lookup(
        lines, rerun_batches, BATCH_KEY, "inner", stored=True
    ).filter("loaded_at > last_run_start")
    late_counts = late_lines.groupBy(*BATCH_KEY).agg(count("*").alias("late_lines"))
    return batches_to_queue.join(late_counts, list(BATCH_KEY), "left").selectExpr(
        *BATCH_KEY,
        "if(last_run_start is null, 'never_run', 'late_lines') as reason",
        "nvl(late_lines, lines) as unchecked_lines",
        "last_run_start",
        "last_loaded_at",
    )


def failed_verdicts(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    rule_file: str | None = None,
) -> DataFrame:
    """List the tests that would fail an active batch's run, along with the status that would be logged.

    The run status uses the exact percentage and the logged status the rounded one, so they can differ. Writes nothing.
    """
    runner = create_runner(spark, source, output_dir, rule_file)
    results = runner.validate(runner.active_entries())
    return results.filter(verdicts.exceeds_threshold()).select(
        *BATCH_KEY,
        "test_name",
        "threshold_percentage",
        verdicts.percentage("error_count", "total_count").alias("error_percentage"),
        col("result_status").alias("logged_status"),
    )

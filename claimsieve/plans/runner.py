"""Run orchestration: profile and validate batches, log the results, and close their worklist entries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, expr, lit

from claimsieve.functions.verdicts import FAIL, SUCCESS
from claimsieve.operators import worklist
from claimsieve.operators.checks import Check, LineCheck
from claimsieve.operators.containment import (
    is_rule_error,
    validate_with_error_isolation,
)
from claimsieve.operators.joins import join_lookup
from claimsieve.operators.profiling import profile
from claimsieve.operators.reshape import union_all
from claimsieve.operators.validation import (
    summarize_batch_results,
    failing_lines,
    validate,
)
from claimsieve.plans.standard import (
    MODEL_NAME,
    PROFILE_CATEGORY,
    PROFILE_PREFIX,
    PROFILED_COLUMNS,
)
from claimsieve.session import materialize, materialize_with_total
from claimsieve.sources.inputs import create_empty_df
from claimsieve.sources.logs import Logs
from claimsieve.sources.schemas import (
    BATCH_KEY,
    INT,
    LONG,
    SUMMARY_LOG_SCHEMA,
    STRING,
    build_schema,
)

logger = logging.getLogger(__name__)

OUTCOME_SCHEMA = build_schema(
    total_count=LONG,
    tests_run=INT,
    tests_failed=INT,
    profiling_status=STRING,
    validation_status=STRING,
)


def utc_now() -> datetime:
    """Return the current UTC time, truncated to seconds."""
    return datetime.now(timezone.utc).replace(microsecond=0)


class ValidationResults(NamedTuple):
    """Persisted test results, plus the batch key and ``test_name`` of any rule that raised an error."""

    results: DataFrame
    errors: DataFrame | None = None


class RunResult(NamedTuple):
    """The output of a run: each entry's batch outcome, the rows written to the summary log, and the test results."""

    outcomes: DataFrame
    summary: DataFrame
    findings: ValidationResults


@dataclass
class Runner:
    """Validates ``lines`` and updates ``logs`` for any number of batches at once.

    Every step is idempotent, and entries are closed last. After an interruption at any point,
    rerunning the entries that are still active produces the same tables as an uninterrupted run.

    A rule that raises an error on a batch fails that batch's run, and its existing log rows for the batch are kept.
    All other tests and batches continue. Any other failure, such as an I/O error, leaves the entries active.

    An ``entries`` argument can be any DataFrame with ``health_plan`` and ``process_id`` columns.
    """

    lines: DataFrame
    logs: Logs
    checks: Sequence[Check] = ()
    profiled_columns: Sequence[str] | None = PROFILED_COLUMNS
    model_name: str = MODEL_NAME

    def active_entries(self) -> DataFrame:
        """Return the worklist entries that are waiting to run."""
        return worklist.active_entries(self.logs.entries())

    def pin_active_entries(self) -> tuple[DataFrame, int]:
        """Sync changes from the source and return a materialized snapshot of the active entries and their count.

        An entry's ``ticket`` is an idempotency key: it is stable until the entry is closed, so a retry can identify
        the runs it has already logged.
        """
        self.logs.follow_source()
        stored_entries = self.logs.worklist.read(with_private=True)
        snapshot, active_count = materialize_with_total(
            stored_entries.filter(worklist.IS_ACTIVE), count("*")
        )
        # Repeat the filter: dynamic partition pruning of the lines requires a filter on this side of the join.
        entries = snapshot.filter(worklist.IS_ACTIVE)
        return (
            entries.selectExpr(
                "entry_id", *BATCH_KEY, "concat(entry_id, '/', closes) as ticket"
            ),
            active_count,
        )

    def run_worklist(self, batches_per_wave: int | None = None) -> DataFrame:
        """Run every active entry and return its outcome.

        If ``batches_per_wave`` is set, batches are processed in waves of that size in queue order, so that an
        interruption loses at most one wave. Each wave rescans the claim lines.
        """
        if batches_per_wave is not None and batches_per_wave < 1:
            raise ValueError("a wave needs at least one batch")
        entries, active_count = self.pin_active_entries()
        logger.info("%d worklist entries are waiting", active_count)
        if not active_count:
            return create_empty_df(
                entries.sparkSession,
                build_schema(entries.drop("ticket").schema, OUTCOME_SCHEMA),
            )
        if batches_per_wave is None:
            return self.run(entries).outcomes

        wave = expr(f"(batch_position - 1) div {batches_per_wave} as wave")
        queue = worklist.with_batch_position(entries).select(*entries.columns, wave)
        queue, last_wave = materialize_with_total(queue, F.max("wave"))
        waves = (
            queue.filter(col("wave") == wave_index).drop("wave")
            for wave_index in range(last_wave + 1)
        )
        return union_all(self.run(wave_entries).outcomes for wave_entries in waves)

    def run(self, entries: DataFrame) -> RunResult:
        """Run the batches in ``entries``, log one run per entry, and close the batches."""
        start_time = utc_now()
        if "ticket" not in entries.columns:
            self.logs.follow_source()
        validation, summary, profiling_status = self._log_results_and_profile(entries)
        self.log_failing_lines(validation)
        outcomes = self.log_runs(entries, validation, profiling_status, start_time)
        self.close(entries)
        logger.info("Finished the run; its logs are in %s", self.logs.folder)
        return RunResult(outcomes, summary, validation)

    def _log_results_and_profile(
        self, entries: DataFrame
    ) -> tuple[ValidationResults, DataFrame, str]:
        """Write test results and profiles to the summary log, in a single write if nothing fails.

        Returns the validation results, the new summary rows and the profiling status.
        """
        # Build the validation plan first to fail fast on a missing column, before anything is logged.
        results = self.validate(entries)
        try:
            summary = self.log_summary(union_all([results, self.profile(entries)]))
            return (
                ValidationResults(
                    summary.filter("result_status is not null").select(*results.columns)
                ),
                summary,
                SUCCESS,
            )
        except Exception:
            logger.warning(
                "Testing and profiling failed together, and are now tried one at a time"
            )
        validation = self.check(entries, self.log_summary)
        try:
            return (
                validation,
                union_all(
                    [validation.results, self.log_summary(self.profile(entries))]
                ),
                SUCCESS,
            )
        except Exception:
            logger.exception("Profiling failed; the run goes ahead")
            return validation, validation.results, FAIL

    def check(
        self,
        entries: DataFrame,
        persist_fn: Callable[[DataFrame], DataFrame] = materialize,
    ) -> ValidationResults:
        """Validate the batches in ``entries`` and save the results with ``persist_fn``, isolating rule errors."""
        try:
            return ValidationResults(persist_fn(self.validate(entries)))
        except Exception as error:
            if not is_rule_error(error):
                raise
            logger.warning(
                "A rule raised an error: %s", str(error).strip().partition("\n")[0]
            )
        results, errors = validate_with_error_isolation(
            self.lines, self.checks, entries
        )
        return ValidationResults(persist_fn(results), errors)

    def validate(self, entries: DataFrame) -> DataFrame:
        """Build the validation query for the batches in ``entries``; nothing is written."""
        return validate(self.lines, self.checks, entries)

    def profile(self, entries: DataFrame) -> DataFrame:
        """Build the profiling query for the batches in ``entries``, labelled for the summary log; nothing is written."""
        labels = {
            "test_category": lit(PROFILE_CATEGORY),
            "test_name": concat(lit(PROFILE_PREFIX), "column_name"),
        }
        return (
            profile(self.lines, self.profiled_columns, entries)
            .withColumns(labels)
            .drop("column_name")
        )

    def log_summary(self, results: DataFrame) -> DataFrame:
        """Upsert test or profile results into the summary log and return the new rows."""
        missing_columns = sorted(
            set(SUMMARY_LOG_SCHEMA.names) - {"model_name", *results.columns}
        )
        log_rows = results.withColumns(
            {
                "model_name": lit(self.model_name),
                **dict.fromkeys(missing_columns, lit(None)),
            }
        )
        return self.logs.summary_log.replace(log_rows).drop(*missing_columns)

    def log_failing_lines(self, validation: ValidationResults) -> DataFrame:
        """Replace the failure log's rows for these validation results and return the new rows.

        Existing rows are deleted for every completed test, so a test that now passes has none left.
        """
        results, errors = validation
        model_name = lit(self.model_name)
        detail_test_names = [
            check.name for check in self.checks if check.owns_failure_detail
        ]
        keys_to_replace = results.filter(
            col("test_name").isin(detail_test_names)
        ).withColumn("model_name", model_name)
        # A check that raised an error is scanned separately, over only the batches where it has a failing result.
        errored_tests = (
            set()
            if errors is None
            else {
                row.test_name for row in errors.select("test_name").distinct().collect()
            }
        )
        check_groups = [
            [check]
            for check in self.checks
            if check.name in errored_tests and isinstance(check, LineCheck)
        ]
        check_groups.append(
            [check for check in self.checks if check.name not in errored_tests]
        )
        failures = union_all(
            failing_lines(self.lines, group, results) for group in check_groups
        )
        return self.logs.failure_detail.replace(
            failures.withColumn("model_name", model_name), keys=keys_to_replace
        )

    def log_runs(
        self,
        entries: DataFrame,
        validation: ValidationResults,
        profiling_status: str,
        start_time: datetime,
        end_time: datetime | None = None,
        label: str = "",
    ) -> DataFrame:
        """Append one run per entry to the run log and return the entries' outcomes. ``end_time`` defaults to now.

        A run is skipped if an attempt interrupted before closing already logged the same outcome for its ticket.
        """
        # A batch with no applicable checks has no results, so it defaults to success.
        outcomes = (
            join_lookup(entries, summarize_batch_results(validation.results), BATCH_KEY)
            .fillna({"tests_run": 0, "validation_status": SUCCESS})
            .withColumn("tests_failed", expr("nvl(array_size(failed_tests), 0)"))
            .withColumn("profiling_status", lit(profiling_status))
        )
        if validation.errors is not None:
            errored_batches = validation.errors.select(
                *BATCH_KEY, lit(FAIL).alias("_raised")
            ).distinct()
            status = coalesce("_raised", "validation_status")
            outcomes = join_lookup(outcomes, errored_batches, BATCH_KEY).withColumn(
                "validation_status", status
            )

        runs = outcomes.withColumns(
            {
                "run_start_time": lit(start_time),
                "run_end_time": lit(end_time or utc_now()),
            }
        )
        if "ticket" in entries.columns and self.logs.run_log.exists():
            logged_runs = self.logs.run_log.read_matching(entries, with_private=True)
            runs = join_lookup(
                runs,
                logged_runs,
                ["ticket", "profiling_status", "validation_status"],
                "left_anti",
            )
        self.logs.run_log.append(runs, label)
        return outcomes.select(*entries.drop("ticket").columns, *OUTCOME_SCHEMA.names)

    def close(self, entries: DataFrame) -> None:
        """Close every stored worklist row for the batches in ``entries``."""
        table = self.logs.worklist
        table.replace(
            worklist.close_open_entries(table.read_matching(entries, with_private=True))
        )

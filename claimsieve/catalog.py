"""Registry of jobs that can be run by name, grouped by topic."""

from claimsieve.plans import (
    anomalies,
    batch_checks,
    codes,
    declared,
    estimates,
    failures,
    history,
    integrity,
    loading,
    models,
    profiles,
    rule_files,
    runs,
    upkeep,
)
from claimsieve.streaming import intake, line_tests
from claimsieve.streaming import integrity as live_integrity
from claimsieve.streaming import profiles as live_profiles

JOBS_BY_TOPIC = {
    "Runs and logs": (
        runs.run_worklist,
        runs.run_single_batch,
        runs.contain_rule_errors,
        runs.validate_active_batches,
        runs.profile_active_batches,
        runs.failure_detail_of_run,
        runs.summary_log_upsert,
        runs.failure_detail_upsert,
        runs.run_log_append,
        runs.worklist_close,
        runs.worklist_queue,
        runs.requeue_batches,
        runs.failed_verdicts,
        upkeep.publish_log_tables,
        upkeep.export_table,
        upkeep.compact_logs,
    ),
    "Checks of every batch": (
        batch_checks.null_checks,
        batch_checks.conditional_value_checks,
        batch_checks.diagnosis_lookup_check,
        batch_checks.service_code_lookup_check,
        batch_checks.missing_claim_lines_check,
        batch_checks.client_duplicate_check,
        batch_checks.custom_query_check,
        batch_checks.cross_table_rule_checks,
        batch_checks.expression_rule_check,
        batch_checks.value_range_checks,
        batch_checks.member_lookup_check,
        batch_checks.member_coverage_check,
        batch_checks.validate_whole_plans,
        batch_checks.validate_selection,
        batch_checks.validate_ignoring_case,
    ),
    "Declared rules": (
        declared.declared_rule_guard,
        declared.declared_null_checks,
        declared.declared_conditional_checks,
        declared.declared_lookup_checks,
        declared.declared_duplicate_checks,
        declared.log_declared_rules,
        rule_files.validate_client_rules,
    ),
    "Loading and publishing": (
        loading.staged_claims,
        loading.load_claim_files,
        loading.validate_claim_files,
        loading.unreadable_values,
        loading.publish_clean_claims,
        loading.merge_current_claim_lines,
    ),
    "Gaps, duplicates and links": (
        integrity.claim_line_gaps,
        integrity.gaps_filled_by_other_batches,
        integrity.duplicate_claim_keys,
        integrity.compare_duplicate_keys,
        integrity.cross_batch_duplicates,
        integrity.unmatched_reversals,
        integrity.duplicate_clusters,
        integrity.replacement_chains,
    ),
    "Code lists": (
        codes.top_unknown_codes,
        codes.suggest_code_corrections,
        codes.lookup_list_health,
    ),
    "Profiles": (
        profiles.profile_all_columns,
        profiles.amount_profile,
        profiles.top_column_values,
        profiles.value_patterns,
        profiles.profile_drift,
    ),
    "Failure analysis": (
        failures.failure_overlap,
        failures.paid_amount_at_risk,
        failures.threshold_what_if,
        failures.failure_detail_changes,
        failures.sample_failure_examples,
        failures.suggest_conditional_rules,
    ),
    "Log reports": (
        history.log_reconciliation,
        history.incomplete_runs,
        history.monthly_scorecard,
        history.failure_streak_alerts,
        history.run_durations,
        history.suggest_thresholds,
    ),
    "Estimates": (
        estimates.approx_column_profile,
        estimates.approx_distinct_rollup,
        estimates.approx_amount_quantiles,
        estimates.approx_dominant_values,
        estimates.sampled_error_rates,
    ),
    "Learned models": (
        models.impute_place_of_service,
        models.expected_allowed_amount,
        anomalies.anomalous_batches,
    ),
    "Streams": (
        line_tests.stream_line_tests,
        line_tests.stream_failing_records,
        line_tests.stream_weekly_error_rates,
        live_integrity.stream_duplicate_check,
        live_integrity.stream_open_gaps,
        live_profiles.stream_column_profile,
        intake.stream_claim_files,
        intake.stream_batch_deliveries,
        intake.stream_worklist,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}

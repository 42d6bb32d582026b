SELECT entry_id, health_plan, process_id, total_count, tests_run, tests_failed, 'SUCCESS' AS profiling_status,
    validation_status
FROM active_entries
JOIN outcomes USING (health_plan, process_id)

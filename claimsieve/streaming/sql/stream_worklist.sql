SELECT health_plan, process_id, count(*) AS entry_count, total_count, failed_tests, validation_status
FROM active_entries
JOIN outcomes USING (health_plan, process_id)
GROUP BY ALL

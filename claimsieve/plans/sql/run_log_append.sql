SELECT * FROM run_log
UNION ALL
SELECT TIMESTAMPTZ '2025-07-01 02:00:00+00', TIMESTAMPTZ '2025-07-01 02:30:00+00', health_plan, process_id, 'SUCCESS',
    validation_status
FROM active_entries
JOIN outcomes USING (health_plan, process_id)

SELECT health_plan, process_id, CASE WHEN last_run IS NULL THEN 'never_run' ELSE 'late_lines' END AS reason,
    count(*) FILTER (last_run IS NULL OR loaded_at > last_run) AS unchecked_lines,
    last_run AS last_run_start, max(loaded_at) AS last_loaded_at
FROM claim_lines
LEFT JOIN last_runs USING (health_plan, process_id)
ANTI JOIN active_batches USING (health_plan, process_id)
GROUP BY health_plan, process_id, last_run
HAVING unchecked_lines > 0

SELECT health_plan, process_id, test_name, threshold_percentage, 100 * error_count / total_count AS error_percentage,
    result_status AS logged_status
FROM results
JOIN active_batches USING (health_plan, process_id)
WHERE fails_run

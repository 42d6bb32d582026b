SELECT health_plan, process_id, test_name, total_count, error_count, error_percentage, result_status
FROM results
WHERE total_count > 0 AND test_category = 'client_specific_check'

SELECT health_plan, process_id, total_count, error_count, error_percentage, result_status
FROM results
WHERE total_count > 0 AND test_name = 'DX1_DX2_Lookup_Check'

SELECT rule_id, health_plan, process_id, total_count, error_count, error_percentage, result_status
FROM rule_results
WHERE total_count > 0 AND test_category = 'conditional_value_check'

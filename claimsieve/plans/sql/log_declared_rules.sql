SELECT health_plan, process_id, 'declared_rules' AS model_name, test_category,
    coalesce(test_name, 'Rule') || '_' || rule_id AS test_name, total_count, error_count,
    threshold AS threshold_percentage, error_percentage, result_status
FROM rule_results
JOIN active_batches USING (health_plan, process_id)

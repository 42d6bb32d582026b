WITH cleared AS (
    SELECT health_plan, process_id, 'claims_source' AS model_name, test_name
    FROM active_batches, tests
    WHERE test_category != 'client_specific_check'
)
SELECT * FROM failure_detail ANTI JOIN cleared USING (health_plan, process_id, model_name, test_name)
UNION ALL BY NAME
SELECT * FROM new_details

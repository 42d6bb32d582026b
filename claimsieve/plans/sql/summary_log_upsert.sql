WITH new_rows AS (SELECT * FROM summary_rows JOIN active_batches USING (health_plan, process_id))
SELECT * FROM summary_log ANTI JOIN new_rows USING (health_plan, process_id, model_name, test_name)
UNION ALL BY NAME
SELECT * FROM new_rows

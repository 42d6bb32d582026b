SELECT * FROM profile_rows JOIN active_batches USING (health_plan, process_id)

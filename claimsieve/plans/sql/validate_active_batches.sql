SELECT * EXCLUDE (fails_run, is_line_test) FROM results JOIN active_batches USING (health_plan, process_id)

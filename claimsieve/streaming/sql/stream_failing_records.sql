SELECT DISTINCT health_plan, process_id, record_id, test_name, test_category FROM failures JOIN tests USING (test_name)

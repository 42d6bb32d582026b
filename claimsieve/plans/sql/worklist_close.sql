SELECT entry_id, w.health_plan, w.process_id, CASE WHEN a.health_plan IS NULL THEN is_active ELSE 0 END AS is_active
FROM worklist w
LEFT JOIN active_batches a USING (health_plan, process_id)

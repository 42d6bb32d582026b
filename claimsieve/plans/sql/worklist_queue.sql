SELECT entry_id, row_number() OVER (ORDER BY entry_id) AS queue_position, health_plan, process_id,
    total_count AS line_count,
    row_number() OVER (PARTITION BY health_plan, process_id ORDER BY entry_id) > 1 AS is_repeat,
    (sum(total_count) OVER (ORDER BY entry_id) - total_count)::BIGINT AS lines_ahead
FROM active_entries
JOIN known_batches USING (health_plan, process_id)

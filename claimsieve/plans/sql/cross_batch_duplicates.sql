SELECT health_plan, claim_number, claim_line, dos_from, paid_date, service_paid_amount,
    count(DISTINCT process_id) AS batch_count, count(*) AS line_count,
    first(process_id ORDER BY loaded_at, process_id) AS first_process_id,
    last(process_id ORDER BY loaded_at, process_id) AS last_process_id
FROM claim_lines
WHERE claim_number IS NOT NULL
GROUP BY ALL
HAVING batch_count > 1

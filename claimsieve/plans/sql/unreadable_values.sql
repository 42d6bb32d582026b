WITH unreadable AS (
    SELECT health_plan, process_id, 'claim_line' AS column_name, claim_line AS text FROM lines WHERE line_number IS NULL
    UNION ALL SELECT health_plan, process_id, 'service_paid_amount', service_paid_amount FROM lines WHERE paid IS NULL
    UNION ALL SELECT health_plan, process_id, 'allowed_amount', allowed_amount FROM lines WHERE allowed IS NULL
    UNION ALL SELECT health_plan, process_id, 'submitted_amount', submitted_amount FROM lines WHERE submitted IS NULL
)
SELECT health_plan, process_id, column_name, total_count, count(*) AS unreadable_count,
    count(DISTINCT text) AS distinct_count, min(text) AS example
FROM unreadable
JOIN batches USING (health_plan, process_id)
WHERE text IS NOT NULL
GROUP BY ALL

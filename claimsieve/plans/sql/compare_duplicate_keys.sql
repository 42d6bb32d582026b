WITH repeats (health_plan, process_id, key_name) AS (
    SELECT health_plan, process_id, 'same_line' FROM claim_lines
    GROUP BY health_plan, process_id, claim_number, claim_line HAVING count(*) > 1
    UNION ALL
    SELECT health_plan, process_id, 'same_payment' FROM claim_lines
    GROUP BY health_plan, process_id, claim_number, claim_line, dos_from, paid_date, service_paid_amount
    HAVING count(*) > 1
    UNION ALL
    SELECT health_plan, process_id, 'same_service' FROM claim_lines
    GROUP BY health_plan, process_id, member_id, dos_from, service_code HAVING count(*) > 1
),
trials AS (
    SELECT health_plan, key_name, total_count, coalesce(errors, 0) AS error_count
    FROM (SELECT *, unnest(['same_line', 'same_payment', 'same_service']) AS key_name FROM batches)
    LEFT JOIN (SELECT *, count(*) AS errors FROM repeats GROUP BY ALL) USING (health_plan, process_id, key_name)
)
SELECT health_plan, key_name, count(*) AS batch_count, count(*) FILTER (error_count > 0) AS affected_batches,
    sum(total_count)::BIGINT AS line_count, sum(error_count)::BIGINT AS duplicate_count,
    (max((20000 * error_count + total_count) // (2 * total_count)) * 0.01)::DECIMAL(5, 2) AS worst_percentage
FROM trials
GROUP BY ALL

WITH counts AS (
    SELECT health_plan, process_id, sum(line_count)::BIGINT AS total_count,
        count(claim_number) FILTER (members > 1) AS error_count
    FROM (
        SELECT health_plan, process_id, claim_number, count(*) AS line_count, count(DISTINCT member_id) AS members
        FROM claim_lines
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT health_plan, process_id, total_count, error_count,
    ((20000 * error_count + total_count) // (2 * total_count) * 0.01)::DECIMAL(5, 2) AS error_percentage,
    CASE WHEN error_percentage > 0 THEN 'FAIL' ELSE 'PASS' END AS result_status
FROM counts

WITH counts AS (
    SELECT health_plan, process_id, count(*) AS total_count,
        count(*) FILTER (
            translate(trim(claim_status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                IN ('PAID', 'P')
            AND paid > allowed
        ) AS error_count
    FROM lines
    GROUP BY ALL
)
SELECT health_plan, process_id, total_count, error_count,
    ((20000 * error_count + total_count) // (2 * total_count) * 0.01)::DECIMAL(5, 2) AS error_percentage,
    CASE WHEN error_percentage > 5 THEN 'FAIL' ELSE 'PASS' END AS result_status
FROM counts

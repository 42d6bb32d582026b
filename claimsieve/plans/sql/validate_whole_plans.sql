WITH errors AS (
    SELECT health_plan, test_name FROM failures
    UNION ALL
    SELECT health_plan, 'Missing_ClaimLines_Check' FROM plan_gaps
    UNION ALL
    SELECT health_plan, 'Client_Specific_Duplicate_Check_' || health_plan
    FROM keyed_lines
    GROUP BY health_plan, claim_number, claim_line, dos_from, paid_date, service_paid_amount
    HAVING count(*) > 1
),
counts AS (
    SELECT p.health_plan, t.test_name, threshold, total_count, count(e.test_name) AS error_count
    FROM (SELECT health_plan, count(*) AS total_count FROM claim_lines GROUP BY ALL) p
    JOIN tests t ON only_plan IS NULL OR only_plan = p.health_plan
    LEFT JOIN errors e ON e.health_plan = p.health_plan AND e.test_name = t.test_name
    GROUP BY ALL
)
SELECT health_plan, test_name, total_count, error_count,
    ((20000 * error_count + total_count) // (2 * total_count) * 0.01)::DECIMAL(5, 2) AS error_percentage,
    CASE WHEN error_percentage > threshold THEN 'FAIL' ELSE 'PASS' END AS result_status
FROM counts

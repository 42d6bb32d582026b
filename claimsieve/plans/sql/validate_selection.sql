WITH steps AS (
    SELECT lead(line_number::BIGINT) OVER (PARTITION BY claim_number ORDER BY line_number) - line_number AS step
    FROM lines
    WHERE line_number IS NOT NULL
),
table_errors AS (
    SELECT test_name FROM failures
    UNION ALL SELECT 'Missing_ClaimLines_Check' FROM steps WHERE step > 1
)
SELECT test_category, test_name, n AS total_count, error_count,
    threshold::DECIMAL(9, 4) AS threshold_percentage,
    ((20000 * error_count + n) // (2 * greatest(n, 1)) * 0.01)::DECIMAL(5, 2) AS error_percentage,
    CASE WHEN error_percentage > threshold THEN 'FAIL' ELSE 'PASS' END AS result_status,
    100 * error_count > threshold * n AS fails_run
FROM (
    SELECT t.*, (SELECT count(*) FROM table_errors e WHERE e.test_name = t.test_name) AS error_count,
        (SELECT count(*) FROM claim_lines) AS n
    FROM tests t
    WHERE only_plan IS NULL
)

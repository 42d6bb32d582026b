WITH high_lines AS (
    SELECT health_plan, process_id, count(*) FILTER (line_number > 50) AS errors,
        bool_or(claim_line IS NOT NULL AND line_number IS NULL) AS raises
    FROM lines
    GROUP BY ALL
)
SELECT entry_id, health_plan, process_id,
    CASE WHEN raises THEN 'ERROR' WHEN errors > 0 THEN 'FAIL' ELSE 'PASS' END AS rule_status,
    CASE WHEN rule_status != 'ERROR' THEN coalesce(errors, 0) END AS error_count,
    tests_run + (rule_status != 'ERROR')::INTEGER AS tests_logged,
    tests_failed AS standard_failed,
    'SUCCESS' AS profiling_status,
    CASE WHEN rule_status = 'PASS' AND tests_failed = 0 THEN 'SUCCESS' ELSE 'FAIL' END AS validation_status
FROM active_entries
JOIN outcomes USING (health_plan, process_id)
LEFT JOIN high_lines USING (health_plan, process_id)

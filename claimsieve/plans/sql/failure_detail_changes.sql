WITH logged AS (
    SELECT DISTINCT health_plan, process_id, test_name, record_id, true AS was_logged
    FROM failure_detail
    WHERE model_name = 'claims_source' AND test_name IN (SELECT test_name FROM tests WHERE is_line_test)
),
failing AS (SELECT DISTINCT health_plan, process_id, test_name, record_id, true AS fails FROM failures),
present AS (SELECT DISTINCT health_plan, process_id, record_id, true AS is_present FROM claim_lines)
SELECT health_plan, process_id, test_name,
    count(was_logged) AS logged_records,
    count(was_logged) FILTER (fails) AS still_failing,
    count(was_logged) FILTER (fails IS NULL AND is_present) AS fixed_records,
    count(was_logged) FILTER (is_present IS NULL) AS removed_records,
    count(fails) FILTER (was_logged IS NULL) AS newly_failing
FROM (SELECT * FROM logged FULL JOIN failing USING (health_plan, process_id, test_name, record_id))
LEFT JOIN present USING (health_plan, process_id, record_id)
GROUP BY ALL
HAVING logged_records > 0

WITH figures AS (
    SELECT health_plan, process_id, test_name, max(error_percentage) AS figure, max(threshold_percentage) AS threshold
    FROM summary_log
    WHERE model_name = 'claims_source' AND total_count > 0 AND error_percentage IS NOT NULL
    GROUP BY ALL
),
suggestions AS (
    SELECT health_plan, test_name, count(*) AS batch_count,
        (list(figure ORDER BY figure))[(9 * count(*) + 9) // 10] AS suggested_threshold
    FROM figures
    GROUP BY health_plan, test_name
)
SELECT health_plan, test_name, batch_count, suggested_threshold,
    count(*) FILTER (figure > suggested_threshold) AS would_fail, max(threshold) AS current_threshold
FROM figures
JOIN suggestions USING (health_plan, test_name)
WHERE batch_count >= 5
GROUP BY ALL

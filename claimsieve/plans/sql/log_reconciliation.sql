WITH summaries AS (
    SELECT health_plan, process_id, model_name, test_name, count(*) AS copies,
        max(CASE WHEN result_status = 'FAIL'
            AND test_category IN ('column_null_check', 'conditional_value_check', 'reference_table_check')
            THEN coalesce(error_count, 0) ELSE 0 END) AS promised
    FROM summary_log
    GROUP BY ALL
),
details AS (SELECT health_plan, process_id, model_name, test_name, count(*) AS kept FROM failure_detail GROUP BY ALL)
SELECT health_plan, process_id, model_name, test_name, coalesce(copies, 0) AS summary_rows,
    coalesce(kept, 0) AS detail_rows, CASE WHEN copies = 1 THEN promised END AS expected_rows,
    CASE
        WHEN summary_rows = 0 THEN 'no_summary'
        WHEN summary_rows > 1 THEN 'repeated_summary'
        WHEN detail_rows < expected_rows THEN 'missing_detail'
        WHEN detail_rows > expected_rows THEN 'surplus_detail'
    END AS problem
FROM summaries
FULL JOIN details USING (health_plan, process_id, model_name, test_name)
WHERE problem IS NOT NULL

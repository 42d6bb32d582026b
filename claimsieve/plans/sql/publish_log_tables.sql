WITH ran AS (SELECT health_plan, process_id FROM active_entries UNION ALL SELECT 'OrvelaVT', 'PRC00000001'),
new_rows AS (SELECT * FROM summary_rows SEMI JOIN ran USING (health_plan, process_id)),
cleared AS (SELECT * FROM new_rows WHERE test_category NOT IN ('client_specific_check', 'column_profile')),
logged (health_plan, process_id, kind, status) AS (
    SELECT health_plan, process_id, 'summary', result_status
    FROM summary_log ANTI JOIN new_rows USING (health_plan, process_id, model_name, test_name)
    UNION ALL SELECT health_plan, process_id, 'summary', result_status FROM new_rows
    UNION ALL SELECT health_plan, process_id, 'detail', NULL
    FROM failure_detail ANTI JOIN cleared USING (health_plan, process_id, model_name, test_name)
    UNION ALL SELECT health_plan, process_id, 'detail', NULL
    FROM failures JOIN new_rows USING (health_plan, process_id, test_name) WHERE result_status = 'FAIL'
    UNION ALL SELECT health_plan, process_id, 'run', validation_status FROM run_log
    UNION ALL SELECT health_plan, process_id, 'run', validation_status
    FROM ran JOIN outcomes USING (health_plan, process_id)
)
SELECT health_plan, process_id,
    count(*) FILTER (kind = 'summary') AS summary_rows,
    count(*) FILTER (kind = 'summary' AND status = 'FAIL') AS failed_results,
    count(*) FILTER (kind = 'detail') AS detail_rows,
    count(*) FILTER (kind = 'run') AS run_rows,
    count(*) FILTER (kind = 'run' AND status = 'FAIL') AS failed_runs
FROM logged
GROUP BY ALL

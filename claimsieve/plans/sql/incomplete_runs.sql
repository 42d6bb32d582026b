WITH closed_batches AS (
    SELECT health_plan, process_id
    FROM worklist
    WHERE health_plan IS NOT NULL AND process_id IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(is_active = 0) AND NOT bool_or(is_active = 1)
),
expected_names AS (
    SELECT test_name, only_plan FROM tests
    UNION ALL SELECT 'ColumnProfile_' || column_name, NULL FROM profiled_columns
),
missing_names AS (
    SELECT health_plan, process_id, test_name
    FROM closed_batches JOIN expected_names ON only_plan IS NULL OR only_plan = health_plan
    EXCEPT SELECT health_plan, process_id, test_name FROM summary_log WHERE model_name = 'claims_source'
),
audited AS (
    SELECT health_plan, process_id, last_run, coalesce(missing_count, 0)::INTEGER AS missing_count, missing_results,
        EXISTS (
            FROM run_log r
            WHERE r.health_plan = c.health_plan AND r.process_id = c.process_id
                AND run_start_time = last_run AND profiling_status = 'FAIL'
        ) AS profiling_failed
    FROM closed_batches c
    LEFT JOIN last_runs USING (health_plan, process_id)
    LEFT JOIN (
        SELECT health_plan, process_id, count(*) AS missing_count,
            string_agg(test_name, ',' ORDER BY test_name) AS missing_results
        FROM missing_names
        GROUP BY ALL
    ) USING (health_plan, process_id)
)
SELECT health_plan, process_id,
    CASE
        WHEN last_run IS NULL THEN 'no_run'
        WHEN profiling_failed THEN 'profiling_failed'
        WHEN missing_count > 0 THEN 'missing_results'
    END AS problem,
    last_run, missing_count, missing_results
FROM audited
WHERE problem IS NOT NULL

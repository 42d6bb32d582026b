WITH kept AS (
    SELECT *
    FROM summary_log
    WHERE model_name = 'claims_source' AND result_status IN ('PASS', 'FAIL') AND error_count IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY health_plan, process_id, test_name ORDER BY result_status, error_count DESC, total_count DESC
    ) = 1
)
SELECT health_plan, date_trunc('month', make_timestamp(epoch_us(last_run)))::DATE AS run_month, test_name,
    count(*) AS batch_count, count(*) FILTER (result_status = 'FAIL') AS failed_batches,
    sum(total_count)::BIGINT AS total_count, sum(error_count)::BIGINT AS error_count,
    CASE WHEN sum(total_count) = 0 THEN 0 ELSE 100 * sum(error_count) / sum(total_count) END AS error_percentage
FROM kept
LEFT JOIN last_runs USING (health_plan, process_id)
GROUP BY 1, 2, 3

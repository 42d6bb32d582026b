WITH runs AS (
    SELECT DISTINCT *, date_trunc('month', make_timestamp(epoch_us(run_start_time)))::DATE AS run_month,
        CASE WHEN run_end_time >= run_start_time
             THEN (epoch_us(run_end_time) - epoch_us(run_start_time)) // 1000000 END AS seconds
    FROM run_log
)
SELECT health_plan, run_month, count(*) AS run_count,
    count(*) FILTER (profiling_status = 'FAIL') AS profiling_failures,
    count(*) FILTER (validation_status = 'FAIL') AS validation_failures,
    count(*) FILTER (seconds IS NULL) AS backward_runs,
    (list(seconds ORDER BY seconds NULLS LAST))[(count(seconds) + 1) // 2] AS median_seconds,
    (list(seconds ORDER BY seconds NULLS LAST))[(95 * count(seconds) + 99) // 100] AS p95_seconds,
    max(seconds) AS max_seconds
FROM runs
GROUP BY health_plan, run_month

WITH verdicts AS (
    SELECT health_plan, process_id, test_name, last_run, bool_or(result_status = 'FAIL') AS failed
    FROM summary_log
    JOIN last_runs USING (health_plan, process_id)
    WHERE model_name = 'claims_source' AND result_status IN ('PASS', 'FAIL')
    GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY health_plan, test_name ORDER BY last_run, process_id) AS place,
        place - row_number() OVER (PARTITION BY health_plan, test_name, failed ORDER BY last_run, process_id) AS streak,
        count(*) OVER (PARTITION BY health_plan, test_name) AS places
    FROM verdicts
)
SELECT health_plan, test_name, arg_min(process_id, place) AS first_process_id,
    arg_max(process_id, place) AS last_process_id,
    min(last_run) AS first_run, max(last_run) AS last_run, count(*) AS batch_count, max(place) = max(places) AS ongoing
FROM placed
WHERE failed
GROUP BY health_plan, test_name, streak
HAVING count(*) >= 3

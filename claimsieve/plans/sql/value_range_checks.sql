WITH counts AS (
    SELECT health_plan, process_id, 'SubmittedAmount_Range_Check' AS test_name, count(*) AS total_count,
        count(*) FILTER (submitted < 0 OR submitted > 5000) AS error_count
    FROM lines
    GROUP BY ALL
    UNION ALL
    SELECT health_plan, process_id, 'PaidDate_Range_Check', count(*),
        count(*) FILTER (paid_date < dos_from OR paid_date > make_timestamp(epoch_us(loaded_at))::DATE)
    FROM lines
    GROUP BY ALL
)
SELECT health_plan, process_id, test_name, total_count, error_count,
    ((20000 * error_count + total_count) // (2 * total_count) * 0.01)::DECIMAL(5, 2) AS error_percentage,
    CASE WHEN error_percentage > 1 THEN 'FAIL' ELSE 'PASS' END AS result_status
FROM counts

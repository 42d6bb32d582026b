SELECT health_plan, test_name, threshold, count(*) AS batch_count,
    count(*) FILTER (error_percentage > threshold) AS failed_batches,
    coalesce(sum(error_count) FILTER (error_percentage > threshold), 0)::BIGINT AS detail_rows
FROM results, (VALUES (0), (1), (2), (5), (10), (20)) AS trials (threshold)
WHERE is_line_test AND total_count > 0
GROUP BY ALL

SELECT health_plan, make_timestamp(epoch_us(loaded_at))::DATE - days_back::INTEGER AS period_start,
    count(*) AS line_count, count(*) FILTER (len(failed_tests) > 0) AS failing_count,
    100 * failing_count / line_count AS failing_percentage
FROM judged_lines, range(7) AS week (days_back)
GROUP BY 1, 2

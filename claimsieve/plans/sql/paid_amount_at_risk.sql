SELECT CASE grouping(health_plan, line_of_business) WHEN 0 THEN 'business' WHEN 1 THEN 'plan' ELSE 'all' END
        AS group_level,
    health_plan, line_of_business, count(*) AS line_count, count(*) FILTER (len(failed_tests) > 0) AS failing_count,
    coalesce(sum(abs(paid)), 0) AS total_amount,
    coalesce(sum(abs(paid)) FILTER (len(failed_tests) > 0), 0) AS amount_at_risk
FROM judged_lines
GROUP BY ROLLUP (health_plan, line_of_business)

SELECT health_plan, claim_number, count(*) AS gap_count, sum(missing_lines)::BIGINT AS missing_lines,
    min(line_before) + 1 AS first_missing
FROM plan_gaps
WHERE claim_number IS NOT NULL
GROUP BY ALL

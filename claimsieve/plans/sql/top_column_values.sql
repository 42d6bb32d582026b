SELECT health_plan, column_name,
    (row_number() OVER (PARTITION BY health_plan, column_name ORDER BY count(*) DESC, cell))::INTEGER AS value_rank,
    cell AS value_text, count(*) AS line_count, count(*) / plan_lines AS line_share
FROM cells
JOIN (SELECT health_plan, count(*) AS plan_lines FROM claim_lines GROUP BY ALL) USING (health_plan)
WHERE cell IS NOT NULL
GROUP BY health_plan, column_name, cell, plan_lines
QUALIFY value_rank <= 10

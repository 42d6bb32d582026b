WITH pooled AS (
    SELECT *, sum(null_count) OVER earlier AS nulls_before, sum(total_count) OVER earlier AS lines_before
    FROM profiles
    JOIN (SELECT health_plan, process_id, min(loaded_at) AS first_loaded FROM claim_lines GROUP BY ALL)
        USING (health_plan, process_id)
    WINDOW earlier AS (
        PARTITION BY health_plan, column_name ORDER BY first_loaded, process_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    )
)
SELECT health_plan, process_id, column_name, null_percentage, 100 * nulls_before / lines_before AS baseline_percentage,
    coalesce(20 * abs(null_count * lines_before - nulls_before * total_count) > total_count * lines_before, false)
        AS drifted
FROM pooled

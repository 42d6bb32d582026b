WITH marked AS (
    SELECT health_plan, process_id, loaded_at,
        epoch_us(loaded_at) - lag(epoch_us(loaded_at)) OVER (PARTITION BY health_plan, process_id ORDER BY loaded_at)
            > 1800000000 AS after_pause
    FROM claim_lines
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY health_plan, process_id ORDER BY loaded_at) AS delivery
    FROM marked
)
SELECT health_plan, process_id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    count(*) AS line_count
FROM numbered
GROUP BY health_plan, process_id, delivery

SELECT *,
    CASE WHEN found_lines = missing_lines THEN 'closed' WHEN found_lines = 0 THEN 'open' ELSE 'narrowed' END
        AS gap_state
FROM (
    SELECT g.*, count(DISTINCT l.line_number) AS found_lines
    FROM batch_gaps g
    LEFT JOIN lines l ON l.health_plan = g.health_plan AND l.claim_number = g.claim_number
        AND l.process_id != g.process_id AND l.line_number > line_before AND l.line_number < line_after
    WHERE g.claim_number IS NOT NULL
    GROUP BY ALL
)

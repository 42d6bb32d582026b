SELECT *, reversal_count - payment_count AS excess_count
FROM (
    SELECT health_plan, claim_number, line_number, abs(paid) AS amount,
        count(DISTINCT record_id) FILTER (claim_status IN ('PAID', 'P') AND paid > 0) AS payment_count,
        count(DISTINCT record_id) FILTER (claim_status IN ('REVERSED', 'R') AND paid < 0) AS reversal_count
    FROM lines
    WHERE claim_number IS NOT NULL AND line_number IS NOT NULL
    GROUP BY ALL
)
WHERE reversal_count > payment_count

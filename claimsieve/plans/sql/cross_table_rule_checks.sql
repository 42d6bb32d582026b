WITH judged AS (
    SELECT health_plan, process_id, claim_number,
        paid::DECIMAL(38, 4) * count(paid) OVER batch > 10 * sum(paid) OVER batch AS high,
        claim_number IS NOT NULL AND claim_status IN ('DENIED', 'D')
            AND bool_or(claim_status IN ('PAID', 'P')) OVER claim AS mixed,
        bool_or(line_number = 1) OVER claim IS NOT TRUE AS headless,
        paid > 0 AND listed IS NULL AS stranger
    FROM lines
    LEFT JOIN (SELECT DISTINCT health_plan, member_id, true AS listed FROM member_roster) USING (health_plan, member_id)
    WINDOW batch AS (PARTITION BY health_plan, process_id), claim AS (PARTITION BY health_plan, process_id, claim_number)
),
counts AS (
    SELECT health_plan, process_id,
        unnest(['High_Paid_Check', 'Mixed_Status_Check', 'First_Line_Check', 'Paid_NonMember_Check']) AS test_name,
        count(*) AS total_count,
        unnest([count(*) FILTER (high), count(*) FILTER (mixed), count(DISTINCT claim_number) FILTER (headless),
            count(*) FILTER (stranger)]) AS error_count
    FROM judged
    GROUP BY health_plan, process_id
)
SELECT *, ((20000 * error_count + total_count) // (2 * total_count) * 0.01)::DECIMAL(5, 2) AS error_percentage,
    CASE WHEN error_percentage > 1 THEN 'FAIL' ELSE 'PASS' END AS result_status
FROM counts

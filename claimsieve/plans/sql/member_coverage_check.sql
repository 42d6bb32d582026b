WITH counts AS (
    SELECT health_plan, process_id, count(*) FILTER (checkable) AS checked_count, count(*) AS total_count,
        count(*) FILTER (checkable AND NOT covered) AS error_count
    FROM (
        SELECT *,
            dos_from IS NOT NULL AND EXISTS (
                SELECT 1 FROM member_roster r WHERE r.health_plan = l.health_plan AND r.member_id = l.member_id
            ) AS checkable,
            EXISTS (
                SELECT 1 FROM member_roster r
                WHERE r.health_plan = l.health_plan AND r.member_id = l.member_id
                    AND coalesce(enrolled_from <= dos_from, true) AND coalesce(enrolled_to >= dos_from, true)
            ) AS covered
        FROM claim_lines l
    )
    GROUP BY ALL
)
SELECT health_plan, process_id, checked_count, total_count, error_count,
    ((20000 * error_count + total_count) // (2 * total_count) * 0.01)::DECIMAL(5, 2) AS error_percentage,
    CASE WHEN error_percentage > 5 THEN 'FAIL' ELSE 'PASS' END AS result_status
FROM counts

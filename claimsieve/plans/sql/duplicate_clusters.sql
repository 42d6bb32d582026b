WITH RECURSIVE links AS (
    SELECT record_id, min(record_id) OVER (PARTITION BY health_plan, claim_number, claim_line) AS other
    FROM claim_lines
    WHERE claim_number IS NOT NULL AND claim_line IS NOT NULL
    UNION
    SELECT record_id, min(record_id) OVER (PARTITION BY health_plan, member_id, dos_from, service_code)
    FROM claim_lines
    WHERE member_id IS NOT NULL AND dos_from IS NOT NULL AND service_code IS NOT NULL
),
neighbours AS (
    SELECT record_id, other FROM links WHERE record_id != other
    UNION SELECT other, record_id FROM links WHERE record_id != other
),
-- A cluster's least record has no lesser neighbour, so it is enough to spread from such records.
reached (record_id, origin) AS (
    SELECT record_id, record_id FROM neighbours GROUP BY record_id HAVING min(other) > record_id
    UNION
    SELECT other, origin FROM reached JOIN neighbours USING (record_id) WHERE other > origin
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT record_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)

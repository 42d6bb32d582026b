WITH entries AS (
    SELECT 'diagnosis_codes' AS list_name, diagnosis_code_nodec AS code FROM diagnosis_codes
    UNION ALL SELECT 'service_codes', service_code FROM service_codes
),
uses AS (
    SELECT 'diagnosis_codes' AS list_name, unnest([diagnosis1, diagnosis2]) AS code FROM lines
    UNION SELECT 'service_codes', service FROM lines
),
per_code AS (
    SELECT list_name, code, count(*) AS copies, count(uses.code) > 0 AS is_used
    FROM entries
    LEFT JOIN uses USING (list_name, code)
    GROUP BY ALL
)
SELECT list_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (code IS NULL), 0)::BIGINT AS null_count,
    count(code) AS distinct_count,
    count(code) FILTER (copies > 1) AS repeated_count,
    count(code) FILTER (NOT is_used) AS unused_count,
    CASE WHEN row_count = 0 THEN 'fails_every_line' WHEN null_count > 0 THEN 'fails_no_line' ELSE 'normal' END AS effect
FROM (VALUES ('diagnosis_codes'), ('service_codes')) AS lists (list_name)
LEFT JOIN per_code USING (list_name)
GROUP BY list_name

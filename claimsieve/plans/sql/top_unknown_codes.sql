WITH unknown AS (
    SELECT health_plan, process_id, 'diagnosis' AS code_set, code
    FROM (SELECT *, unnest([diagnosis1, diagnosis2]) AS code FROM lines)
    ANTI JOIN diagnosis_codes ON code = diagnosis_code_nodec
    UNION ALL
    SELECT health_plan, process_id, 'service', service
    FROM lines
    ANTI JOIN service_codes s ON service = s.service_code
)
SELECT health_plan, code_set,
    (row_number() OVER (PARTITION BY health_plan, code_set ORDER BY count(*) DESC, code))::INTEGER AS code_rank,
    code, count(*) AS use_count, count(DISTINCT process_id) AS batch_count
FROM unknown
WHERE code IS NOT NULL
GROUP BY health_plan, code_set, code
QUALIFY code_rank <= 20

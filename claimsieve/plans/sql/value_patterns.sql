SELECT health_plan, column_name,
    regexp_replace(regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g')
        AS value_pattern,
    count(*) AS line_count, count(DISTINCT text) AS distinct_count, min(text) AS example
FROM (
    UNPIVOT claim_lines ON claim_line, member_id, service_code, service_paid_amount, primary_diag_code
    INTO NAME column_name VALUE text
)
GROUP BY ALL

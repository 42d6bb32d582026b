WITH client_rules (test_name, test_category, threshold, only_plan) AS (
    VALUES
    ('Payment_Date_Present', 'column_null_check', 2.5, NULL),
    ('Denied_Allows_Nothing', 'conditional_value_check', 5, 'TessmirNM'),
    ('Third_Diagnosis_Known', 'reference_table_check', 1, NULL),
    ('Member_On_Roster', 'reference_table_check', 5, 'OrvelaVT'),
    ('Allowed_Within_Submitted', 'value_range_check', 1, NULL),
    ('Paid_Amount_Readable', 'predicate_check', 0.5, NULL),
    ('Few_Gaps', 'data_integrity_check', 0.5, 'OrvelaVT'),
    ('Record_Loaded_Once', 'client_specific_check', 0, 'OrvelaVT'),
    ('Service_Billed_Once', 'client_specific_check', 3, 'OrvelaVT'),
    ('One_Business_Per_Claim', 'data_integrity_check', 0, 'TessmirNM')
),
client_errors (health_plan, process_id, test_name) AS (
    SELECT health_plan, process_id, 'Payment_Date_Present' FROM lines WHERE paid_date IS NULL
    UNION ALL
    SELECT health_plan, process_id, 'Denied_Allows_Nothing' FROM lines
    WHERE translate(rtrim(claim_status, ' '), 'deni', 'DENI') IN ('DENIED', 'D') AND allowed != 0
    UNION ALL
    SELECT health_plan, process_id, 'Third_Diagnosis_Known' FROM lines
    WHERE replace(diag_code3, '.', '') NOT IN (SELECT diagnosis_code_nodec FROM diagnosis_codes)
    UNION ALL
    SELECT health_plan, process_id, 'Member_On_Roster' FROM lines
    WHERE member_id NOT IN (SELECT member_id FROM member_roster WHERE health_plan = 'OrvelaVT')
    UNION ALL
    SELECT health_plan, process_id, 'Allowed_Within_Submitted' FROM lines WHERE allowed < 0 OR allowed > submitted
    UNION ALL
    SELECT health_plan, process_id, 'Paid_Amount_Readable' FROM lines
    WHERE service_paid_amount IS NOT NULL AND paid IS NULL
    UNION ALL
    SELECT health_plan, process_id, 'Few_Gaps' FROM batch_gaps
    UNION ALL
    SELECT health_plan, process_id, 'Record_Loaded_Once' FROM lines
    GROUP BY health_plan, process_id, record_id HAVING count(*) > 1
    UNION ALL
    SELECT health_plan, process_id, 'Service_Billed_Once' FROM lines
    GROUP BY health_plan, process_id, member_id, dos_from, service_code HAVING count(*) > 1
    UNION ALL
    SELECT health_plan, process_id, 'One_Business_Per_Claim' FROM lines
    GROUP BY health_plan, process_id, claim_number HAVING count(DISTINCT line_of_business) > 1
)
SELECT health_plan, process_id, test_category, test_name, total_count, coalesce(errors, 0) AS error_count,
    threshold::DECIMAL(9, 4) AS threshold_percentage,
    ((20000 * error_count + total_count) // (2 * total_count) * 0.01)::DECIMAL(5, 2) AS error_percentage,
    CASE WHEN error_percentage > threshold THEN 'FAIL' ELSE 'PASS' END AS result_status
FROM batches
JOIN client_rules ON only_plan IS NULL OR only_plan = health_plan
LEFT JOIN (SELECT *, count(*) AS errors FROM client_errors GROUP BY ALL) USING (health_plan, process_id, test_name)

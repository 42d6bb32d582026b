WITH letters AS (SELECT 'abcdefghijklmnopqrstuvwxyz' AS small, upper(small) AS large),
diagnoses AS (SELECT translate(rtrim(diagnosis_code_nodec, ' '), small, large) FROM diagnosis_codes, letters),
services AS (SELECT translate(rtrim(service_code, ' '), small, large) FROM service_codes, letters),
loose_lines AS (
    SELECT health_plan, process_id, paid,
        translate(rtrim(claim_status, ' '), small, large) AS status,
        translate(rtrim(diagnosis1, ' '), small, large) NOT IN (FROM diagnoses)
            AND translate(rtrim(diagnosis2, ' '), small, large) NOT IN (FROM diagnoses) AS bad_diagnoses,
        translate(rtrim(service, ' '), small, large) NOT IN (FROM services) AS bad_service
    FROM lines, letters
),
loose_counts AS (
    UNPIVOT (
        SELECT health_plan, process_id,
            count(*) FILTER (bad_diagnoses) AS DX1_DX2_Lookup_Check,
            count(*) FILTER (bad_service) AS ServiceCode_Lookup_Check,
            count(*) FILTER (status IN ('PAID', 'P') AND paid < 0) AS PaidClaims_PositivePaidAmount_Check,
            count(*) FILTER (status IN ('DENIED', 'D') AND paid != 0) AS DeniedClaims_ZeroPaidAmount_Check,
            count(*) FILTER (status IN ('REVERSED', 'R') AND paid > 0) AS ReverseClaims_NegativeAmount_Check
        FROM loose_lines
        GROUP BY ALL
    )
    ON COLUMNS(* EXCLUDE (health_plan, process_id)) INTO NAME test_name VALUE loose_errors
)
SELECT health_plan, process_id, test_name, total_count, error_count AS exact_errors, loose_errors,
    result_status AS exact_status,
    CASE WHEN (20000 * loose_errors + total_count) // (2 * total_count) > 100 * threshold_percentage
         THEN 'FAIL' ELSE 'PASS' END AS loose_status
FROM results
JOIN loose_counts USING (health_plan, process_id, test_name)

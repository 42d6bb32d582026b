SELECT file_name, line_no, health_plan, process_id,
    kept[1] AS claim_number,
    kept[2] AS claim_line,
    kept[3] AS member_id,
    kept[4]::DATE AS dos_from,
    kept[5]::DATE AS paid_date,
    kept[6] AS claim_status,
    kept[7] AS line_of_business,
    kept[8] AS service_code,
    kept[9] AS service_paid_amount,
    kept[10] AS allowed_amount,
    kept[11] AS submitted_amount,
    kept[12] AS primary_diag_code,
    kept[13] AS secondary_diag_code,
    kept[14] AS diag_code3,
    kept[15] AS diag_code4,
    kept[16] AS diag_code5,
    kept[17] AS place_of_service,
    kept[18] AS bill_type,
    reject_reason
FROM (SELECT *, CASE WHEN reject_reason IS NULL THEN fields END AS kept FROM file_fields) f
WHERE received_at = (SELECT max(received_at) FROM claim_file_lines d WHERE d.file_name = f.file_name)

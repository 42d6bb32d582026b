SELECT health_plan, claim_number, line_number, record_id, process_id, claim_status, service_paid_amount, loaded_at
FROM lines
WHERE claim_number IS NOT NULL AND line_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY health_plan, claim_number, line_number
    ORDER BY loaded_at DESC, record_id DESC, process_id DESC, claim_status DESC NULLS LAST,
        service_paid_amount DESC NULLS LAST
) = 1

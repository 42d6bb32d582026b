SELECT record_id, health_plan, process_id, claim_number, line_number, paid, allowed, submitted,
    nullif(array_to_string(list_sort(failed_tests || CASE
        WHEN (claim_line IS NOT NULL AND line_number IS NULL) OR (service_paid_amount IS NOT NULL AND paid IS NULL)
            OR (allowed_amount IS NOT NULL AND allowed IS NULL) OR (submitted_amount IS NOT NULL AND submitted IS NULL)
        THEN ['Unreadable_Value'] ELSE []
    END), ','), '') AS reasons,
    CASE WHEN reasons IS NULL THEN 'clean' ELSE 'quarantine' END AS destination
FROM judged_lines
JOIN active_batches USING (health_plan, process_id)

-- What the other statements build on. A statement that does not name a definition does not compute it.
WITH
bare_lines AS (
    SELECT *,
        trim(claim_line, ' ') AS line_text,
        trim(translate(service_paid_amount, '$,', ''), ' ') AS paid_text,
        trim(translate(allowed_amount, '$,', ''), ' ') AS allowed_text,
        trim(translate(submitted_amount, '$,', ''), ' ') AS submitted_text
    FROM claim_lines
),
money_pattern AS (SELECT '[+-]?([0-9]{1,14}(\.[0-9]*)?|\.[0-9]+)' AS money),
-- Claim lines with their numbers read and their codes written as the lists write them.
lines AS (
    SELECT bare_lines.* EXCLUDE (line_text, paid_text, allowed_text, submitted_text),
        CASE WHEN line_text = '' THEN 0
             WHEN regexp_full_match(line_text, '[+-]?[0-9]{1,9}') THEN line_text::INTEGER END AS line_number,
        CASE WHEN paid_text = '' THEN 0
             WHEN regexp_full_match(paid_text, money) THEN paid_text::DECIMAL(19, 4) END AS paid,
        CASE WHEN allowed_text = '' THEN 0
             WHEN regexp_full_match(allowed_text, money) THEN allowed_text::DECIMAL(19, 4) END AS allowed,
        CASE WHEN submitted_text = '' THEN 0
             WHEN regexp_full_match(submitted_text, money) THEN submitted_text::DECIMAL(19, 4) END AS submitted,
        replace(primary_diag_code, '.', '') AS diagnosis1,
        replace(secondary_diag_code, '.', '') AS diagnosis2,
        left(trim(service_code, ' '), 5) AS service
    FROM bare_lines, money_pattern
),
batches AS (SELECT health_plan, process_id, count(*) AS total_count FROM claim_lines GROUP BY ALL),
active_entries AS (
    SELECT entry_id, health_plan, process_id
    FROM worklist
    WHERE is_active = 1 AND health_plan IS NOT NULL AND process_id IS NOT NULL
),
active_batches AS (SELECT DISTINCT health_plan, process_id FROM active_entries),
-- Every batch that has lines, waits in the worklist, or is the weekly feed of the examples.
known_batches AS (
    SELECT health_plan, process_id, coalesce(total_count, 0) AS total_count
    FROM (
        SELECT health_plan, process_id FROM batches
        UNION SELECT * FROM active_batches
        UNION SELECT 'OrvelaVT', 'PRC00000001'
    )
    LEFT JOIN batches USING (health_plan, process_id)
),
tests (test_name, test_category, threshold, only_plan, is_line_test) AS (
    VALUES
    ('PlaceofService_BillType_NullCheck', 'column_null_check', 5, NULL, true),
    ('DX1_DX5_NullCheck', 'column_null_check', 5, NULL, true),
    ('DX1_DX2_Lookup_Check', 'reference_table_check', 1, NULL, true),
    ('ServiceCode_Lookup_Check', 'reference_table_check', 5, NULL, true),
    ('PaidClaims_PositivePaidAmount_Check', 'conditional_value_check', 5, NULL, true),
    ('DeniedClaims_ZeroPaidAmount_Check', 'conditional_value_check', 5, NULL, true),
    ('ReverseClaims_NegativeAmount_Check', 'conditional_value_check', 5, NULL, true),
    ('Zero_AllowedAmount_NonZero_PaidAmount_Check', 'conditional_value_check', 5, NULL, true),
    ('Zero_SubmittedAmount_NonZero_PaidAmount_Check', 'conditional_value_check', 5, NULL, true),
    ('Missing_ClaimLines_Check', 'data_integrity_check', 0, NULL, false),
    ('Client_Specific_Duplicate_Check_OrvelaVT', 'client_specific_check', 0, 'OrvelaVT', false),
    ('Client_Specific_Duplicate_Check_TessmirNM', 'client_specific_check', 0, 'TessmirNM', false)
),
-- Each line with the names of the line tests that it fails.
judged_lines AS (
    SELECT *,
        list_filter([
            CASE WHEN coalesce(place_of_service, bill_type) IS NULL THEN 'PlaceofService_BillType_NullCheck' END,
            CASE WHEN coalesce(primary_diag_code, secondary_diag_code, diag_code3, diag_code4, diag_code5) IS NULL
                 THEN 'DX1_DX5_NullCheck' END,
            CASE WHEN diagnosis1 NOT IN (SELECT diagnosis_code_nodec FROM diagnosis_codes)
                  AND diagnosis2 NOT IN (SELECT diagnosis_code_nodec FROM diagnosis_codes)
                 THEN 'DX1_DX2_Lookup_Check' END,
            CASE WHEN service NOT IN (SELECT service_code FROM service_codes) THEN 'ServiceCode_Lookup_Check' END,
            CASE WHEN claim_status IN ('PAID', 'P') AND paid < 0 THEN 'PaidClaims_PositivePaidAmount_Check' END,
            CASE WHEN claim_status IN ('DENIED', 'D') AND paid != 0 THEN 'DeniedClaims_ZeroPaidAmount_Check' END,
            CASE WHEN claim_status IN ('REVERSED', 'R') AND paid > 0 THEN 'ReverseClaims_NegativeAmount_Check' END,
            CASE WHEN allowed = 0 AND paid != 0 THEN 'Zero_AllowedAmount_NonZero_PaidAmount_Check' END,
            CASE WHEN submitted = 0 AND paid != 0 THEN 'Zero_SubmittedAmount_NonZero_PaidAmount_Check' END
        ], lambda name: name IS NOT NULL) AS failed_tests
    FROM lines
),
failures AS (SELECT * EXCLUDE (failed_tests), unnest(failed_tests) AS test_name FROM judged_lines),
batch_gaps AS (
    SELECT health_plan, process_id, claim_number, line_number::BIGINT AS line_before,
        lead(line_number::BIGINT) OVER (PARTITION BY health_plan, process_id, claim_number ORDER BY line_number)
            AS line_after,
        line_after - line_before - 1 AS missing_lines
    FROM lines
    WHERE line_number IS NOT NULL
    QUALIFY missing_lines > 0
),
plan_gaps AS (
    SELECT health_plan, claim_number, line_number::BIGINT AS line_before,
        lead(line_number::BIGINT) OVER (PARTITION BY health_plan, claim_number ORDER BY line_number) - line_before - 1
            AS missing_lines
    FROM lines
    WHERE line_number IS NOT NULL
    QUALIFY missing_lines > 0
),
-- The lines of plans with a duplicate key, with the columns outside that key blanked.
keyed_lines AS (
    SELECT health_plan, process_id, record_id, claim_number, claim_line,
        NULL::DATE AS dos_from, NULL::DATE AS paid_date, NULL::VARCHAR AS service_paid_amount
    FROM claim_lines WHERE health_plan = 'OrvelaVT'
    UNION ALL
    SELECT health_plan, process_id, record_id, claim_number, claim_line, dos_from, paid_date, service_paid_amount
    FROM claim_lines WHERE health_plan = 'TessmirNM'
),
duplicated_keys AS (
    SELECT * EXCLUDE (record_id), count(*) AS line_count, count(DISTINCT record_id) AS record_count,
        min(record_id) AS first_record_id, max(record_id) AS last_record_id
    FROM keyed_lines
    GROUP BY ALL
    HAVING count(*) > 1
),
error_counts AS (
    SELECT health_plan, process_id, test_name, count(*) AS errors
    FROM (
        SELECT health_plan, process_id, test_name FROM failures
        UNION ALL SELECT health_plan, process_id, 'Missing_ClaimLines_Check' FROM batch_gaps
        UNION ALL SELECT health_plan, process_id, 'Client_Specific_Duplicate_Check_' || health_plan FROM duplicated_keys
    )
    GROUP BY ALL
),
-- The standard tests on every known batch.
results AS (
    SELECT b.health_plan, b.process_id, 'claims_source' AS model_name, test_category, t.test_name, total_count,
        coalesce(errors, 0) AS error_count,
        threshold::DECIMAL(9, 4) AS threshold_percentage,
        (CASE WHEN total_count = 0 THEN 0 ELSE (20000 * error_count + total_count) // (2 * total_count) END * 0.01)
            ::DECIMAL(5, 2) AS error_percentage,
        CASE WHEN error_percentage > threshold THEN 'FAIL' ELSE 'PASS' END AS result_status,
        100 * error_count > threshold * total_count AS fails_run,
        is_line_test
    FROM known_batches b
    JOIN tests t ON only_plan IS NULL OR only_plan = b.health_plan
    LEFT JOIN error_counts e ON e.health_plan = b.health_plan AND e.process_id = b.process_id
        AND e.test_name = t.test_name
),
outcomes AS (
    SELECT health_plan, process_id, total_count, count(*)::INTEGER AS tests_run,
        count(*) FILTER (fails_run)::INTEGER AS tests_failed,
        string_agg(test_name, ',' ORDER BY test_name) FILTER (fails_run) AS failed_tests,
        CASE WHEN bool_or(fails_run) THEN 'FAIL' ELSE 'SUCCESS' END AS validation_status
    FROM results
    GROUP BY ALL
),
-- The lines behind the line tests that active batches fail.
new_details AS (
    SELECT health_plan, process_id, model_name, test_category, test_name, record_id, claim_number, claim_line,
        member_id, dos_from, paid_date, claim_status, line_of_business, service_code, service_paid_amount,
        primary_diag_code, secondary_diag_code
    FROM failures
    JOIN results USING (health_plan, process_id, test_name)
    JOIN active_batches USING (health_plan, process_id)
    WHERE result_status = 'FAIL'
),
profiled_columns (column_name) AS (
    VALUES ('member_id'), ('dos_from'), ('paid_date'), ('service_code'), ('claim_status'), ('line_of_business'),
        ('service_paid_amount'), ('primary_diag_code')
),
-- One row per line and profiled column. Dates with four-digit years sort as their text does.
cells AS (
    SELECT health_plan, process_id, column_name,
        CASE column_name
            WHEN 'member_id' THEN member_id
            WHEN 'dos_from' THEN dos_from::VARCHAR
            WHEN 'paid_date' THEN paid_date::VARCHAR
            WHEN 'service_code' THEN service_code
            WHEN 'claim_status' THEN claim_status
            WHEN 'line_of_business' THEN line_of_business
            WHEN 'service_paid_amount' THEN service_paid_amount
            WHEN 'primary_diag_code' THEN primary_diag_code
        END AS cell
    FROM claim_lines, profiled_columns
),
-- The profile of every known batch.
profiles AS (
    SELECT health_plan, process_id, column_name, total_count,
        total_count - count(cell) AS null_count,
        CASE WHEN total_count = 0 THEN 0 ELSE 100 * (total_count - count(cell)) / total_count END AS null_percentage,
        count(DISTINCT cell) AS distinct_count,
        left(min(cell), 30) AS min_value,
        left(max(cell), 30) AS max_value
    FROM (SELECT * FROM known_batches, profiled_columns)
    LEFT JOIN cells USING (health_plan, process_id, column_name)
    GROUP BY health_plan, process_id, column_name, total_count
),
profile_rows AS (
    SELECT health_plan, process_id, 'claims_source' AS model_name, 'column_profile' AS test_category,
        'ColumnProfile_' || column_name AS test_name, * EXCLUDE (health_plan, process_id, column_name)
    FROM profiles
),
summary_rows AS (
    SELECT * EXCLUDE (fails_run, is_line_test) FROM results UNION ALL BY NAME SELECT * FROM profile_rows
),
last_runs AS (SELECT health_plan, process_id, max(run_start_time) AS last_run FROM run_log GROUP BY ALL),
-- Declared rules with their parsed column list and the first reason why they cannot run.
text_columns (name) AS (
    SELECT unnest(['health_plan', 'process_id', 'claim_number', 'claim_line', 'member_id', 'claim_status',
        'line_of_business', 'service_code', 'service_paid_amount', 'allowed_amount', 'submitted_amount',
        'primary_diag_code', 'secondary_diag_code', 'diag_code3', 'diag_code4', 'diag_code5', 'place_of_service',
        'bill_type', 'replaces_claim_number', 'remark'])
),
vetted_rules AS (
    SELECT r.*,
        list_transform(string_split(column_list, ','), lambda name: trim(name, ' ')) AS column_names,
        CASE
            WHEN coalesce(test_category, '') NOT IN
                ('column_null_check', 'reference_table_check', 'client_specific_check', 'conditional_value_check')
                THEN 'bad_category'
            WHEN threshold IS NULL THEN 'no_threshold'
            WHEN NOT coalesce(CASE test_category
                WHEN 'conditional_value_check' THEN list_contains(texts, match_column)
                    AND check_column IN ('service_paid_amount', 'allowed_amount', 'submitted_amount')
                WHEN 'reference_table_check' THEN list_has_all(texts, column_names)
                ELSE list_has_all(texts || ['record_id', 'dos_from', 'paid_date', 'loaded_at'], column_names)
            END, false) THEN 'bad_column'
            WHEN test_category = 'reference_table_check'
                AND coalesce(lookup_table, '') NOT IN ('diagnosis_codes', 'service_codes') THEN 'bad_lookup'
            WHEN test_category = 'client_specific_check' AND health_plan IS NULL THEN 'no_plan'
            WHEN test_category = 'conditional_value_check' AND coalesce(list_count(match_values), 0) = 0
                THEN 'no_values'
            WHEN test_category = 'conditional_value_check'
                AND (check_value IS NULL OR coalesce(check_operator, '') NOT IN ('<', '<=', '=', '!=', '>=', '>'))
                THEN 'bad_condition'
        END AS problem
    FROM declared_rules r, (SELECT list(name) AS texts FROM text_columns)
),
-- Each line under each usable rule of its plan, with the values that the rule names, as text.
rule_lines AS (
    SELECT rule_id, test_category, lookup_table, match_values, check_operator, check_value,
        row_number() OVER () AS line_id, l.health_plan, l.process_id,
        list_transform(column_names, lambda name: line_json ->> name) AS listed_values,
        line_json ->> match_column AS match_text,
        CASE check_column WHEN 'service_paid_amount' THEN paid WHEN 'allowed_amount' THEN allowed ELSE submitted END
            AS checked
    FROM vetted_rules r
    JOIN (SELECT *, to_json(lines) AS line_json FROM lines) l ON r.health_plan IS NULL OR r.health_plan = l.health_plan
    WHERE problem IS NULL
),
rule_failures AS (
    SELECT rule_id, health_plan, process_id
    FROM rule_lines
    WHERE CASE test_category
        WHEN 'column_null_check' THEN list_count(listed_values) = 0
        WHEN 'conditional_value_check' THEN list_contains(match_values, match_text) AND CASE check_operator
            WHEN '<' THEN checked < check_value
            WHEN '<=' THEN checked <= check_value
            WHEN '=' THEN checked = check_value
            WHEN '!=' THEN checked != check_value
            WHEN '>=' THEN checked >= check_value
            WHEN '>' THEN checked > check_value
        END
    END
    UNION ALL
    SELECT rule_id, health_plan, process_id
    FROM (SELECT *, unnest(listed_values) AS code FROM rule_lines WHERE test_category = 'reference_table_check')
    GROUP BY rule_id, health_plan, process_id, line_id
    HAVING bool_and(coalesce(CASE lookup_table
        WHEN 'diagnosis_codes' THEN replace(code, '.', '') NOT IN (SELECT diagnosis_code_nodec FROM diagnosis_codes)
        ELSE left(trim(code, ' '), 5) NOT IN (SELECT service_code FROM service_codes)
    END, false))
),
rule_duplicates AS (
    SELECT rule_id, health_plan, process_id
    FROM rule_lines
    WHERE test_category = 'client_specific_check'
    GROUP BY rule_id, health_plan, process_id, listed_values
    HAVING count(*) > 1
),
-- Every usable rule on every known batch of its plan.
rule_results AS (
    SELECT r.rule_id, b.health_plan, b.process_id, test_category, test_name, threshold, total_count,
        coalesce(errors, 0) AS error_count,
        ((20000 * error_count + total_count) // (2 * greatest(total_count, 1)) * 0.01)::DECIMAL(5, 2)
            AS error_percentage,
        CASE WHEN error_percentage > threshold THEN 'FAIL' ELSE 'PASS' END AS result_status
    FROM known_batches b
    JOIN vetted_rules r ON r.health_plan IS NULL OR r.health_plan = b.health_plan
    LEFT JOIN (
        SELECT *, count(*) AS errors FROM (FROM rule_failures UNION ALL FROM rule_duplicates) GROUP BY ALL
    ) e ON e.rule_id = r.rule_id AND e.health_plan = b.health_plan AND e.process_id = b.process_id
    WHERE problem IS NULL
),
-- Delivered lines other than headers, with their fields and the reason for rejecting them.
file_fields AS (
    SELECT *, list_transform(string_split(raw_text, '|'), lambda field: nullif(field, '')) AS fields,
        CASE
            WHEN raw_text IS NULL OR len(fields) != 18 THEN 'field_count'
            WHEN len(list_filter(fields[4:5], lambda field: field IS NOT NULL AND NOT (
                regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND field >= '0001' AND try_cast(field AS DATE) IS NOT NULL))) > 0 THEN 'bad_date'
        END AS reject_reason
    FROM claim_file_lines
    WHERE line_no != 1
)

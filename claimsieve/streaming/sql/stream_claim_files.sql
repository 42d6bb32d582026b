SELECT file_name, received_at,
    count(*) FILTER (fate = 'header') AS header_lines,
    count(*) FILTER (fate IS NULL) AS accepted_lines,
    count(*) FILTER (fate = 'field_count') AS field_count_errors,
    count(*) FILTER (fate = 'bad_date') AS date_errors
FROM (
    SELECT file_name, received_at, reject_reason AS fate FROM file_fields
    UNION ALL SELECT file_name, received_at, 'header' FROM claim_file_lines WHERE line_no = 1
)
GROUP BY ALL

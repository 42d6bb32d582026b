WITH timed AS (SELECT * REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at) FROM claim_lines),
figures AS (
    UNPIVOT (
        SELECT {
            'total': count(*),
            'filled': count(COLUMNS(*)),
            'different': count(DISTINCT COLUMNS(*)),
            'least': min(COLUMNS(*))::VARCHAR,
            'greatest': max(COLUMNS(*))::VARCHAR
        } AS '\0'
        FROM timed
    )
    ON COLUMNS(*) INTO NAME column_name VALUE f
)
SELECT column_name, f.total AS total_count, f.total - f.filled AS null_count,
    CASE WHEN total_count = 0 THEN 0 ELSE 100 * null_count / total_count END AS null_percentage,
    f.different AS distinct_count,
    left(f.least, CASE column_name WHEN 'loaded_at' THEN 19 ELSE 30 END) AS min_value,
    left(f.greatest, CASE column_name WHEN 'loaded_at' THEN 19 ELSE 30 END) AS max_value
FROM figures

WITH used AS (SELECT diagnosis1 AS code, count(*) AS line_count FROM lines WHERE diagnosis1 IS NOT NULL GROUP BY ALL),
listed AS (
    SELECT code AS candidate, coalesce(line_count, 0) AS popularity
    FROM (SELECT DISTINCT diagnosis_code_nodec AS code FROM diagnosis_codes WHERE diagnosis_code_nodec IS NOT NULL)
    LEFT JOIN used USING (code)
),
unknown AS (
    SELECT *, translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS text
    FROM used
    ANTI JOIN listed ON code = candidate
),
-- The built-in distance counts bytes, so beyond ASCII one edit is spelled out by characters.
matches AS (
    SELECT code, candidate, popularity, (text != candidate)::INTEGER AS distance
    FROM unknown, listed
    WHERE CASE
        WHEN abs(length(text) - length(candidate)) > 1 THEN false
        WHEN strlen(text || candidate) = length(text || candidate) THEN levenshtein(text, candidate) <= 1
        ELSE list_bool_or(list_transform(range(greatest(length(text), length(candidate))), lambda i:
            left(text, i) = left(candidate, i) AND (
                substr(text, i + 2) IN (substr(candidate, i + 1), substr(candidate, i + 2))
                OR substr(text, i + 1) = substr(candidate, i + 2))))
    END
)
SELECT code, line_count, count(candidate) AS candidate_count,
    first(candidate ORDER BY distance, popularity DESC, candidate) AS suggestion, min(distance) AS distance
FROM unknown
LEFT JOIN matches USING (code)
GROUP BY code, line_count

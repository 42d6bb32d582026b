WITH words AS (
    SELECT doc_id, unnest(own) AS word, generate_subscripts(own, 1) AS place, len(own) AS total
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS own FROM documents)
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS w
    FROM words
),
copied AS (SELECT *, place + 12 <= total AND min(doc_id) OVER (PARTITION BY w) < doc_id AS later FROM windows),
covered AS (SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM copied)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents
LEFT JOIN covered USING (doc_id)
GROUP BY doc_id

WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), shingles AS MATERIALIZED (
    SELECT DISTINCT is_item, id,
           unnest([concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4]) FOR i IN range(1, greatest(2, len(w) - 3))])
               AS shingle
    FROM worded
    WHERE len(w) > 0
), leaks AS (
    SELECT doc.id AS doc_id, count(*) / size AS share
    FROM (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item) item
    JOIN shingles doc ON doc.shingle = item.shingle AND NOT doc.is_item
    GROUP BY doc.id, item.id, size
    HAVING share >= 0.8
)
SELECT doc_id, count(share) > 0 AS contaminated, coalesce(max(share), 0) AS containment
FROM documents
LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id

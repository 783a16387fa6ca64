-- The benchmark items of which each document has at least 80% of the five-word shingles.
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
worded AS (
    SELECT side, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
),
shingles AS (
    SELECT DISTINCT
        side,
        id,
        unnest([array_to_string(words[i:i + 4], ' ')
            FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles
    FROM shingles
    WHERE side = 'item'
),
leaks AS (
    SELECT id AS doc_id, item_id, count(*) / n_shingles AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE side = 'document'
    GROUP BY id, item_id, n_shingles
    HAVING 100 * count(*) >= 80 * n_shingles
)
SELECT
    doc_id,
    count(item_id) > 0 AS contaminated,
    count(item_id) AS n_items,
    coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id

WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(CAST(item_id AS VARCHAR), ''), text FROM benchmark
),
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width,
           unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM split
    WHERE item_id IS NOT NULL AND len(words) > 0
),
positions AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS position
    FROM split
    WHERE item_id IS NULL
),
runs AS (
    SELECT doc_id, position, list(word) OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS next_words
    FROM positions
),
cut AS (
    SELECT doc_id, position, next_words[1:width] AS run
    FROM runs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(next_words)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(position, position + width)) AS hit
        FROM cut JOIN windows USING (run)
    )
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL

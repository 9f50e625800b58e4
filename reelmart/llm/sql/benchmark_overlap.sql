WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM (
        SELECT doc_id, item_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
        FROM texts
    )
), windows AS (
    SELECT item_id, len(run) AS size, run AS pattern
    FROM runs
    WHERE item_id IS NOT NULL AND len(run) = least(n_words, 13)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
    FROM (
        SELECT doc_id, place, run[1:size] AS pattern
        FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM runs WHERE doc_id IS NOT NULL)
    )
    JOIN windows USING (pattern)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

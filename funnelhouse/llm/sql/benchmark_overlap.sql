-- Every window of every item, compared with the words at every place of every document.
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 13) AS size, unnest(
        [array_to_string(words[n:n + 12], ' ') FOR n IN range(1, greatest(len(words) - 11, 2))]
    ) AS phrase
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
),
places AS (
    SELECT doc_id, size, unnest(range(len(words))) AS place, unnest(
        [array_to_string(words[n + 1:n + size], ' ') FOR n IN range(len(words))]
    ) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS word
    FROM places JOIN windows USING (phrase, size)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

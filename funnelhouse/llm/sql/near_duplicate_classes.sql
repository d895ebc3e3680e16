-- Every two documents that share a shingle, and every path along their links.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[n:n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2))
        IF len(words) > 0
    ]) AS shingles
    FROM texts
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
paths AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION SELECT paths.doc_id, partner FROM paths JOIN links ON links.doc_id = reached
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(reached) FROM paths WHERE paths.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets

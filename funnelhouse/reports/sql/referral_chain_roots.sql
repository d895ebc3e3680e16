WITH RECURSIVE prospects AS (
    SELECT id AS id_prospect,
        (SELECT min(related_id) FROM typed_profiles WHERE own_id = id AND related_id <> id)
            AS referrer
    FROM (SELECT DISTINCT unnest([own_id, related_id]) AS id FROM typed_profiles)
    WHERE id IS NOT NULL
), descendants (id_prospect, root_prospect, depth) AS (
    SELECT id_prospect, id_prospect, 0 FROM prospects WHERE referrer IS NULL
    UNION ALL
    SELECT p.id_prospect, root_prospect, depth + 1
    FROM descendants d
    JOIN prospects p ON p.referrer = d.id_prospect
)
SELECT id_prospect, referrer, root_prospect, depth, root_prospect IS NULL AS in_loop
FROM prospects
LEFT JOIN descendants USING (id_prospect)

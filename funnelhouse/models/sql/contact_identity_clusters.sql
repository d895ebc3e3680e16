WITH RECURSIVE links AS (
    SELECT DISTINCT a.id_easy_code AS code, b.id_easy_code AS neighbour
    FROM household_phones a
    JOIN household_phones b USING (phone)
), reached (id_easy_code, origin) AS (
    SELECT DISTINCT id_easy_code, id_easy_code FROM contacts_unified WHERE id_easy_code <> 0
    UNION
    SELECT neighbour, origin FROM reached JOIN links ON code = id_easy_code AND origin < neighbour
)
SELECT id_easy_code, min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY id_easy_code

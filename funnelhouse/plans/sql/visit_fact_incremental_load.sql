WITH first_run AS (SELECT *, 1 AS load_run FROM visit_fact_full_load_before_20241001)
SELECT DISTINCT ON (id_prospect) *
FROM (
    FROM first_run
    UNION ALL
    SELECT *, 2 FROM visit_fact_full_load
    WHERE dh_last_modification
        > (SELECT coalesce(max(dh_last_modification), '1900-01-01') FROM first_run)
)
ORDER BY load_run DESC

WITH one_run AS (
    SELECT *, 1 AS load_run FROM visit_criteria_before_20240701
), two_runs AS (
    FROM one_run
    UNION ALL
    SELECT *, 2 FROM visit_criteria_before_20241001
    WHERE dh_last_modification
        > (SELECT coalesce(max(dh_last_modification), '1900-01-01') FROM one_run)
), three_runs AS (
    FROM two_runs
    UNION ALL
    SELECT *, 3 FROM visit_criteria
    WHERE dh_last_modification
        > (SELECT coalesce(max(dh_last_modification), '1900-01-01') FROM two_runs)
)
SELECT DISTINCT ON (id_prospect) * FROM three_runs ORDER BY load_run DESC

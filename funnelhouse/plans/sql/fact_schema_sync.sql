WITH first_run AS (
    SELECT id_prospect, prospect_status, dh_last_modification, cost_center, NULL AS segment,
        NULL AS dh_closing, 1 AS load_run
    FROM prospect_current_state_before_20241001
)
SELECT DISTINCT ON (id_prospect) *
FROM (
    SELECT id_prospect, prospect_status, dh_last_modification, cost_center, segment, dh_closing,
        2 AS load_run
    FROM prospect_current_state
    WHERE dh_last_modification
        > (SELECT coalesce(max(dh_last_modification), '1900-01-01') FROM first_run)
    UNION ALL
    FROM first_run
)
ORDER BY load_run DESC

WITH marked AS (
    SELECT *, (SELECT coalesce(max(dh_last_modification), '1900-01-01')
        FROM prospect_current_state_before_20241001) AS watermark
    FROM state_changes
)
SELECT id_prospect, if(is_new, 'missing', 'stale') AS problem, watermark,
    past.prospect_status AS stored_status, present.prospect_status AS true_status,
    past.dh_last_modification AS stored_modification,
    present.dh_last_modification AS true_modification
FROM marked
WHERE true_modification IS NULL OR true_modification <= watermark

WITH creations AS (
    SELECT event_id, id_prospect, dh_prospect_creation,
        CASE WHEN regexp_full_match(id_easy_code, '[0-9eE.+ -]+')
            THEN try_cast(try_cast(id_easy_code AS DECIMAL(38, 0)) AS BIGINT) END AS code
    FROM typed_events
    WHERE feed = 'created' AND id_prospect IS NOT NULL
)
SELECT DISTINCT event_id, fentradacampana AS dh_campaign_entry, id_prospect, code AS id_easy_code,
    dh_prospect_creation
FROM creations
JOIN inbound_calls ON id_easycode = code
WHERE code <> 0 AND fentradacampana + INTERVAL 100 DAYS >= dh_prospect_creation

WITH moments AS (
    SELECT source_table, id_prospect, dh_campaign_entry, count(*) AS calls
    FROM contacts_unified
    WHERE id_prospect <> 0 AND dh_campaign_entry IS NOT NULL
    GROUP BY ALL
), local_events AS (
    SELECT *, timezone('Europe/Madrid', timezone('UTC', event_datetime)) AS happened
    FROM ranked_events
)
SELECT m.*, arg_max(status, status_rank) AS prospect_status,
    arg_max(cost_center, (happened, event_id)) FILTER (feed IN ('created', 'assigned', 'updated'))
        AS cost_center
FROM moments m
LEFT JOIN local_events e ON e.id_prospect = m.id_prospect AND happened <= dh_campaign_entry
GROUP BY ALL

WITH held AS (
    SELECT id_prospect, event_datetime,
        arg_max(status, status_rank) OVER (PARTITION BY id_prospect ORDER BY event_datetime)
            AS prospect_status
    FROM ranked_events
    WHERE status IS NOT NULL
)
SELECT id_prospect, prospect_status, min(event_datetime) AS valid_from,
    lead(min(event_datetime)) OVER (PARTITION BY id_prospect ORDER BY min(event_datetime))
        AS valid_to
FROM held
GROUP BY id_prospect, prospect_status

WITH feeds AS (
    SELECT id_prospect, feed, list_position(
            ['created', 'updated', 'booked', 'assigned', 'closed', 'offer_sent', 'installed'], feed)
            AS status_rank,
        min(event_datetime) AS first_time, max(event_datetime) AS last_time
    FROM typed_events
    WHERE id_prospect IS NOT NULL AND status_rank IS NOT NULL
    GROUP BY ALL
)
SELECT id_prospect, upper(replace(arg_max(feed, status_rank), '_', '')) AS prospect_status,
    timezone('Europe/Madrid', timezone('UTC', arg_max_null(first_time, status_rank)))
        AS status_since,
    timezone('Europe/Madrid', timezone('UTC', max(last_time))) AS last_event
FROM feeds
GROUP BY id_prospect

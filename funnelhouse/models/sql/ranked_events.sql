-- Dated events of known prospects, with the status that their feed stands for and its rank.
SELECT *, list_position(
        ['created', 'updated', 'booked', 'assigned', 'closed', 'offer_sent', 'installed'], feed)
        AS status_rank,
    if(status_rank IS NULL, NULL, upper(replace(feed, '_', ''))) AS status
FROM distinct_events
WHERE id_prospect IS NOT NULL AND event_datetime IS NOT NULL

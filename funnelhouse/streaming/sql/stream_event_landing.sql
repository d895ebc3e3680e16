SELECT event_id, feed, id_prospect, opportunity_number, event_datetime, loaded_at,
    if(id_prospect IS NULL AND (feed <> 'closed' OR opportunity_number IS NULL),
        'quarantine', 'accepted') AS destination
FROM distinct_events

-- The whole latest event of each prospect and feed; for closures, of each opportunity.
SELECT *
FROM typed_events
WHERE feed = 'closed' OR id_prospect IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY feed, if(feed = 'closed', opportunity_number, id_prospect::VARCHAR)
    ORDER BY event_datetime DESC NULLS FIRST, event_id DESC)

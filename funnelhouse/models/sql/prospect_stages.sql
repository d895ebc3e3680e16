-- Each created prospect with the latest event of every feed as a struct.
WITH by_prospect AS (
    SELECT id_prospect,
        first(e) FILTER (feed = 'created') AS c,
        first(e) FILTER (feed = 'updated') AS u,
        first(e) FILTER (feed = 'booked') AS b,
        first(e) FILTER (feed = 'assigned') AS a,
        first(e) FILTER (feed = 'offer_sent') AS o,
        first(e) FILTER (feed = 'installed') AS i
    FROM latest_events e
    GROUP BY id_prospect
    HAVING bool_or(feed = 'created')
)
SELECT p.*, x
FROM by_prospect p
LEFT JOIN (FROM latest_events WHERE feed = 'closed') x
    ON x.opportunity_number = p.c.opportunity_number

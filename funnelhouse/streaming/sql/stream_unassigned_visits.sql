WITH bookings AS (
    SELECT id_prospect, min(event_datetime) AS booked_at, booked_at + INTERVAL 48 HOURS AS deadline
    FROM ranked_events
    WHERE feed = 'booked'
    GROUP BY id_prospect
), visits AS (
    SELECT *, (SELECT min(event_datetime) FROM ranked_events e WHERE e.id_prospect = b.id_prospect
        AND feed = 'assigned' AND event_datetime >= booked_at) AS assigned_at
    FROM bookings b
)
SELECT *
FROM visits
WHERE deadline < (SELECT max(event_datetime) FROM ranked_events)
    AND coalesce(assigned_at > deadline, true)

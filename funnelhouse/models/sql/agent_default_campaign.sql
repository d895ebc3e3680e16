WITH bookings AS (
    SELECT id_prospect, upper(booker_user) AS id_user,
        (SELECT min(campania_actual) FROM call_agents
            WHERE upper(matricula) = upper(booker_user) AND ln <> '866') AS desk
    FROM latest_events
    WHERE feed = 'booked'
)
SELECT *, (SELECT min(campana_altitude) FROM campaign_lists
    WHERE list_name = 'desks' AND campana = desk) AS campaign
FROM bookings

SELECT coalesce(closure.id_prospect, creation.id_prospect) AS id_prospect,
    max(closure.event_datetime) AS dh_closed_event
FROM typed_events closure
JOIN typed_events creation USING (opportunity_number)
WHERE closure.feed = 'closed' AND creation.feed = 'created' AND creation.id_prospect IS NOT NULL
GROUP BY ALL

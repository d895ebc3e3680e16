-- One row per created event and closure of its opportunity as an overlap.
SELECT creation.id_prospect
FROM distinct_events creation
JOIN distinct_events closure USING (opportunity_number)
WHERE creation.feed = 'created' AND closure.feed = 'closed'
    AND contains(closure.change_reason, 'Due to Opp') AND closure.number_integration_id IS NOT NULL

WITH creations AS (FROM typed_events WHERE feed = 'created'),
checked AS (
    SELECT event_id, feed, id_prospect, opportunity_number,
        CASE WHEN id_prospect IS NULL THEN 'no_id'
            WHEN NOT EXISTS (FROM creations c WHERE c.id_prospect = e.id_prospect)
                THEN 'unknown_prospect'
            WHEN NOT EXISTS (FROM creations c WHERE c.id_prospect = e.id_prospect
                AND c.opportunity_number = e.opportunity_number) THEN 'other_opportunity'
            WHEN event_datetime < (SELECT min(c.event_datetime) FROM creations c
                WHERE c.id_prospect = e.id_prospect) THEN 'before_creation'
        END AS problem
    FROM distinct_events e
    WHERE feed <> 'created'
)
SELECT * FROM checked WHERE problem IS NOT NULL

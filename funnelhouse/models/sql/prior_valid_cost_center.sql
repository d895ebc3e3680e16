SELECT event_id, id_prospect, event_datetime, cost_center AS raw_cost_center,
    lag(nullif(nullif(cost_center, '89'), '892') IGNORE NULLS) OVER (
        PARTITION BY id_prospect ORDER BY event_datetime NULLS LAST, event_id) AS prev_cost_center
FROM distinct_events
WHERE feed = 'updated' AND id_prospect IS NOT NULL

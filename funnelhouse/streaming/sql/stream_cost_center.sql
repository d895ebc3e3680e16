SELECT DISTINCT ON (id_prospect)
    id_prospect, event_id, event_datetime, raw_cost_center, prev_cost_center
FROM prior_valid_cost_center
ORDER BY event_datetime DESC NULLS FIRST, event_id DESC

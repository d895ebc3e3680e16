WITH statements AS (
    SELECT id_prospect, event_datetime AS valid_from, arg_max(cost_center, event_id) AS center
    FROM ranked_events
    WHERE feed IN ('created', 'assigned', 'updated') AND cost_center IS NOT NULL
    GROUP BY ALL
), changes AS (
    FROM statements
    QUALIFY center IS DISTINCT FROM lag(center) OVER (PARTITION BY id_prospect ORDER BY valid_from)
)
SELECT id_prospect, (row_number() OVER history)::INTEGER AS version, center AS cost_center,
    valid_from, lead(valid_from) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY id_prospect ORDER BY valid_from)

WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(valid_from)), max(valid_from),
        INTERVAL 1 MONTH))::DATE AS month
    FROM status_history
), calendar AS (
    SELECT month, month + INTERVAL 1 MONTH AS month_end, unnest(
        ['CREATED', 'UPDATED', 'BOOKED', 'ASSIGNED', 'CLOSED', 'OFFERSENT', 'INSTALLED'])
        AS prospect_status
    FROM months
)
SELECT month, prospect_status,
    count(*) FILTER (valid_from < month_end AND coalesce(valid_to >= month_end, true)) AS prospects,
    count(*) FILTER (date_trunc('month', valid_from) = month) AS entered,
    count(*) FILTER (date_trunc('month', valid_to) = month) AS exited
FROM calendar
LEFT JOIN status_history USING (prospect_status)
GROUP BY month, prospect_status

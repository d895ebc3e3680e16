SELECT feed, date_trunc('hour', event_datetime) AS hour_start, count(*) AS events,
    count(*) FILTER (loaded_at > event_datetime + INTERVAL 24 HOURS) AS late_events,
    count(*) - count(id_prospect) AS keyless_events
FROM distinct_events
WHERE event_datetime IS NOT NULL
GROUP BY ALL

WITH reached AS (
    SELECT id_prospect, feed, min(event_datetime) AS since FROM ranked_events GROUP BY ALL
), steps AS (
    SELECT a.feed AS from_feed, b.feed AS to_feed, date_trunc('month', a.since)::DATE AS month,
        (epoch_us(b.since) - epoch_us(a.since)) / 3600e6 AS duration
    FROM reached a
    JOIN reached b ON a.id_prospect = b.id_prospect AND a.since <= b.since
    WHERE a.feed || '>' || b.feed IN ('created>booked', 'booked>assigned', 'assigned>offer_sent',
        'offer_sent>installed', 'created>installed', 'created>closed')
)
SELECT from_feed, to_feed, month, count(*) AS prospects, avg(duration) AS mean_hours,
    quantile_cont(duration, 0.5) AS median_hours, quantile_cont(duration, 0.9) AS p90_hours
FROM steps
GROUP BY ALL

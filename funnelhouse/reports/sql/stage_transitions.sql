WITH steps AS (
    SELECT id_prospect, feed AS from_feed, lead(feed) OVER history AS to_feed,
        (epoch_us(lead(event_datetime) OVER history) - epoch_us(event_datetime)) / 1e6 AS duration
    FROM ranked_events
    WINDOW history AS (PARTITION BY id_prospect ORDER BY event_datetime, event_id)
)
SELECT from_feed, to_feed, count(*) AS transitions, count(DISTINCT id_prospect) AS prospects,
    count(*) / sum(count(*)) OVER (PARTITION BY from_feed) AS share, avg(duration) AS mean_seconds
FROM steps
WHERE to_feed IS NOT NULL
GROUP BY from_feed, to_feed

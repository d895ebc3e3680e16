-- Each event once.
SELECT DISTINCT ON (event_id) * FROM typed_events

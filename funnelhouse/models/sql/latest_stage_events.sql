SELECT event_id, feed, id_prospect, opportunity_number, event_datetime, status_name, owner_user,
    cost_center
FROM latest_events

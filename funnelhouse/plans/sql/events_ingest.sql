SELECT event_id, feed, opportunity_number, id_prospect, event_datetime, owner_user, cost_center,
    id_easy_code, current_alarm_system, bad_json, loaded_at
FROM distinct_events

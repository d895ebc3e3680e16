SELECT id_prospect, c.opportunity_number,
    CASE WHEN i.event_id IS NOT NULL THEN 'INSTALLED'
        WHEN o.event_id IS NOT NULL THEN 'OFFERSENT'
        WHEN x.id_prospect IS NOT NULL THEN 'CLOSED'
        WHEN a.event_id IS NOT NULL THEN 'ASSIGNED'
        WHEN b.event_id IS NOT NULL THEN 'BOOKED'
        WHEN u.event_id IS NOT NULL THEN 'UPDATED'
        ELSE 'CREATED' END AS prospect_status,
    coalesce(i.status_name, o.status_name, x.status_name, a.status_name, b.status_name)
        AS status_name,
    coalesce(i.installation_date, x.event_datetime, a.event_datetime, b.event_datetime)
        AS dh_status,
    x.change_reason AS closing_reason,
    x.event_datetime AS dh_closing,
    timezone('Europe/Madrid', timezone('UTC', greatest(
        list_max([e.event_datetime FOR e IN [c, u, b, a, o, i, x]]), dh_closed_event)))
        AS dh_last_modification,
    c.dh_prospect_creation
FROM prospect_stages
LEFT JOIN closed_events_backfill USING (id_prospect)

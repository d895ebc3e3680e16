WITH stamps AS (
    SELECT feed AS source, proctime FROM opportunity_events
    UNION ALL SELECT list_name, proctime FROM campaign_lists
    UNION ALL SELECT 'inbound_calls', proctime FROM inbound_calls
    UNION ALL SELECT 'outbound_calls', proctime FROM outbound_calls
    UNION ALL SELECT 'dialer_contacts', proctime FROM dialer_contacts
    UNION ALL SELECT 'web_forms', proctime FROM web_forms
    UNION ALL SELECT 'acd_master', proctime FROM acd_master
    UNION ALL SELECT 'origin_master', proctime FROM origin_master
    UNION ALL SELECT 'contact_profiles', proctime FROM contact_profiles
    UNION ALL SELECT 'prospect_campaigns', proctime FROM prospect_campaigns
    UNION ALL SELECT 'call_agents', proctime FROM call_agents
    UNION ALL SELECT 'staff_users', proctime FROM staff_users
), loads AS (
    SELECT source, CASE WHEN regexp_matches(proctime, '^[0-9]{14}')
        THEN try_strptime(proctime[1:14], '%Y%m%d%H%M%S') END AS loaded_at
    FROM stamps
), expected AS (
    SELECT unnest(['created', 'booked', 'assigned', 'updated', 'offer_sent', 'installed', 'closed',
        'calls', 'dialer', 'desks', 'inbound_calls', 'outbound_calls', 'dialer_contacts',
        'web_forms', 'acd_master', 'origin_master', 'contact_profiles', 'prospect_campaigns',
        'call_agents', 'staff_users']) AS source
)
SELECT source, max(loaded_at) AS max_loaded_at,
    datediff('second', max_loaded_at, TIMESTAMP '2025-01-01 06:00:00') AS age_seconds,
    count(loads.source) - count(loaded_at) AS unreadable_rows,
    CASE WHEN age_seconds IS NULL THEN 'error' WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END
        AS status
FROM expected
LEFT JOIN loads USING (source)
GROUP BY source

SELECT lookback_days, count(present) AS changes,
    count(*) FILTER (present.dh_last_modification + to_days(lookback_days) > (
        SELECT coalesce(max(dh_last_modification), '1900-01-01')
        FROM prospect_current_state_before_20241001)) AS caught,
    caught / nullif(changes, 0) AS caught_share
FROM (SELECT unnest([0, 1, 7, 30, 90, 365]) AS lookback_days)
LEFT JOIN state_changes ON true
GROUP BY lookback_days

SELECT id_prospect, prospect_status, assigned_user, cost_center, dh_last_modification,
    (DATE '2025-01-01' - dh_last_modification::DATE)::INTEGER AS idle_days
FROM prospect_current_state
WHERE prospect_status NOT IN ('INSTALLED', 'CLOSED') AND dh_closing IS NULL
    AND closing_reason IS NULL AND coalesce(idle_days > 30, true)

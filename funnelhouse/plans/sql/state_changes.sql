-- The prospects whose state differs from that of the October load, with both states as structs.
SELECT present.id_prospect, past.id_prospect IS NULL AS is_new, past, present
FROM prospect_current_state present
LEFT JOIN prospect_current_state_before_20241001 past ON past.id_prospect = present.id_prospect
WHERE present IS DISTINCT FROM past

SELECT present.*, if(present IS DISTINCT FROM past, 2, 1) AS load_run
FROM prospect_current_state present
LEFT JOIN prospect_current_state_before_20241201 past ON past.id_prospect = present.id_prospect

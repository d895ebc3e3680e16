SELECT present.*, if(present IS DISTINCT FROM past, 2, 1) AS load_run
FROM visit_fact_full_load_with_next_masters present
JOIN visit_fact_full_load_with_leads_before_20241001 past ON past.id_prospect = present.id_prospect

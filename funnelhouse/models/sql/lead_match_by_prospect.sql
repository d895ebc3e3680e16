SELECT p.id_prospect, p.opportunity_number, p.dh_prospect_creation, l.* EXCLUDE (id_prospect)
FROM opportunity_acds p
JOIN complete_leads l ON l.id_prospect = p.id_prospect
WHERE (l.id_num_acd IN (21, 26, 132, 10)) IS NOT TRUE OR l.ds_origin NOT IN ('', ' ')

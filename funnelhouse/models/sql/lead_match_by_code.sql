SELECT p.id_prospect, p.opportunity_number, p.dh_prospect_creation, l.* EXCLUDE (id_prospect)
FROM opportunity_acds p
JOIN prospect_codes c ON c.id_prospect = p.id_prospect
JOIN complete_leads l ON l.id_easy_code = c.code
WHERE l.dh_campaign_entry + INTERVAL 100 DAYS >= p.dh_prospect_creation
    AND (p.acd_code IN ('-900', '66188', '66419', '60051', '66988')) IS NOT TRUE

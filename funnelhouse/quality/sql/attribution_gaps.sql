SELECT id_prospect, opportunity_number, dh_prospect_creation, ds_acd,
    CASE WHEN id_prospect NOT IN (SELECT id_prospect FROM opportunity_acds) THEN 'no_marketing_acd'
        WHEN coalesce(code, 0) = 0 THEN 'no_contact_code'
        WHEN id_prospect NOT IN (SELECT id_prospect FROM opportunity_acds
            WHERE (acd_code IN ('-900', '66188', '66419', '60051', '66988')) IS NOT TRUE)
            THEN 'acd_not_matched'
        WHEN code IN (SELECT id_easy_code FROM complete_leads WHERE dh_campaign_entry IS NOT NULL)
            THEN 'leads_too_old'
        ELSE 'no_usable_lead' END AS reason
FROM prospect_codes
ANTI JOIN lead_attribution USING (id_prospect)

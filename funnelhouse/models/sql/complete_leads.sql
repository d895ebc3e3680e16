-- Eligible leads made by a person and carrying all their attributes.
SELECT *
FROM eligible_leads
WHERE campaign_name <> 'SP_RunScript' AND trim(source_esp, ' ') <> ''
    AND trim(company_name, ' ') <> '' AND trim(ds_campaign_type, ' ') <> ''

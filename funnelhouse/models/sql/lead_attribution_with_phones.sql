SELECT * FROM lead_attribution
UNION ALL (
    SELECT DISTINCT ON (id_prospect) opportunity_number, id_prospect, source_table, source_cdm,
        channel_cdm, source_esp, source_subcategory, company_name, ds_campaign_type,
        dh_prospect_creation, ds_origin, campaign_name, ds_business_model, dh_campaign_entry,
        criteria
    FROM lead_match_by_phone
    ANTI JOIN lead_attribution USING (id_prospect)
    ORDER BY criteria, dh_campaign_entry, source_table, source_cdm, channel_cdm, source_esp,
        source_subcategory, company_name, ds_campaign_type, ds_origin, campaign_name
)

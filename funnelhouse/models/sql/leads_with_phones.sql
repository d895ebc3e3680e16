-- The leads of all layouts with their attributes, their phones and their contact time.
WITH chosen AS (
    SELECT *, unrouted OR a.source_esp = 'SEGUN ORIGEN' AS by_origin FROM routed_contacts
)
SELECT id_prospect, source_table, id_num_acd, id_easy_code, campaign_name, dh_campaign_entry,
    ds_origin,
    upper(coalesce(d.source_esp, if(by_origin, o.source_esp, a.source_esp))) AS source_esp,
    upper(coalesce(d.source_cdm, if(by_origin, o.source_cdm, a.source_cdm))) AS source_cdm,
    upper(coalesce(d.source_subcategory,
        if(by_origin, o.source_subcategory, a.source_subcategory))) AS source_subcategory,
    upper(coalesce(d.channel_cdm,
        if(unrouted OR a.channel = 'SEGUN ORIGEN', o.channel_cdm, a.channel_cdm))) AS channel_cdm,
    upper(coalesce(d.company_name, if(by_origin, o.company_name, a.company_name))) AS company_name,
    NULL::VARCHAR AS ds_business_model,
    upper(coalesce(d.ds_campaign_type,
        if(by_origin, o.ds_campaign_type, a.ds_campaign_type))) AS ds_campaign_type,
    third_criteria, phones
FROM chosen

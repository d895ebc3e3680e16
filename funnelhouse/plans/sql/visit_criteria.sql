-- The columns of the narrow fact for every prospect.
SELECT id_opportunity, opportunity_number, id_prospect, id_unique_intender, id_easy_code,
    prospect_status, dh_prospect_creation, dh_last_modification, cost_center, dh_visit_appointment,
    dh_end_construction, dh_installation, grupo_ln, dh_status, dh_closing, source_cdm, channel_cdm,
    source_esp, source_subcategory, is_foto_criteria, dh_foto_criteria, is_foto_criteria_online,
    dh_foto_criteria_online, prospect_status_closing_hist, abreviation_his
FROM prospect_consolidated

SELECT DISTINCT opportunity_number, id_prospect, id_easy_code, dh_prospect_creation, acd_code,
    channel_cdm
FROM prospect_current_state
JOIN acd_periods ON upper(trim(name, ' ')) = trim(ds_acd, ' ')
    AND dh_prospect_creation::DATE BETWEEN dt_start AND dt_end
WHERE dh_prospect_creation >= '2017-01-01' AND NOT contains(channel_cdm, 'RELL')

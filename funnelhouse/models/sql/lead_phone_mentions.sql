-- Each complete marketing lead once per phone, with the criterion of that phone's place.
SELECT * EXCLUDE (id_prospect, phones),
    regexp_replace(unnest(phones), '[^0-9]', '', 'g') AS phone,
    unnest(['CRITERIA 3', 'CRITERIA 4', 'CRITERIA 5']) AS criteria
FROM leads_with_phones
WHERE if(id_num_acd IS NULL, ds_origin NOT IN ('', ' '),
        id_num_acd NOT IN (26, 117, 504, 532, 600))
    AND campaign_name <> 'SP_RunScript' AND NOT contains(channel_cdm, 'RELL')
    AND 5 = len([x
        FOR x IN [source_cdm, channel_cdm, source_esp, company_name, ds_campaign_type]
        IF trim(x, ' ') <> ''])

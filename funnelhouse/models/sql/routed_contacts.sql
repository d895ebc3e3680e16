-- Each layout's contacts with their matching ACD (a), origin (o) and dialled ACD (d) as structs.
SELECT 'I' AS source_table, idprospecto AS id_prospect, idnumacd AS id_num_acd,
    id_easycode AS id_easy_code, bi_campana AS campaign_name, fentradacampana AS dh_campaign_entry,
    if(origeninternet = '', desorigen, origeninternet) AS ds_origin,
    [tfnpantalla, tfncontacto1, tfncontacto2] AS phones,
    coalesce(fentradacampana, momento) AS third_criteria,
    coalesce(idnumacd, 0) = 0 AS unrouted, a, o
FROM inbound_calls
JOIN campaign_lists l ON list_name = 'calls' AND campana = bi_campana AND in_scope = 1
LEFT JOIN acd_periods a
    ON a.id_acd = idnumacd AND fentradacampana::DATE BETWEEN a.dt_start AND a.dt_end
LEFT JOIN origin_periods o ON o.name = if(origeninternet = '', desorigen, origeninternet)
    AND fentradacampana::DATE BETWEEN o.dt_start AND o.dt_end
UNION ALL BY NAME
SELECT 'O' AS source_table, a.id_acd AS id_num_acd, id_easycode AS id_easy_code,
    bi_campana AS campaign_name, ct_visita AS dh_campaign_entry, ct_origen AS ds_origin,
    [NULL, ct_tfno_contacto1, ct_tfno_contacto2] AS phones,
    coalesce(horaprimerallamada, moment) AS third_criteria,
    coalesce(a.id_acd, 0) = 0 AS unrouted, a, o
FROM outbound_calls
JOIN campaign_lists l ON list_name = 'calls' AND campana = bi_campana AND in_scope = 1
LEFT JOIN acd_periods a
    ON a.name = upper(trim(ct_grupoacd, ' ')) AND ct_visita::DATE BETWEEN a.dt_start AND a.dt_end
LEFT JOIN origin_periods o ON o.name = ct_origen AND ct_visita::DATE BETWEEN o.dt_start AND o.dt_end
UNION ALL BY NAME
SELECT '8' AS source_table, idprospecto AS id_prospect, idnumacd AS id_num_acd,
    perfildirectorio AS id_easy_code, scampanacreacionprospecto AS campaign_name,
    fentradacampana AS dh_campaign_entry,
    if(origeninternet = '', desorigen, origeninternet) AS ds_origin,
    [tfnpantalla, tfncontacto1, tfncontacto2] AS phones, fentradacampana AS third_criteria,
    coalesce(a.id_acd, 0) = 0 AS unrouted, a, o, d
FROM dialer_contacts
JOIN campaign_lists l ON list_name = 'dialer' AND campana = campania AND campana <> 'SP_AsignMkt'
    AND linea_de_negocio = 'Contact Center'
    AND fentradacampana::DATE BETWEEN fecha_inicio::DATE AND fecha_fin::DATE
LEFT JOIN acd_periods a
    ON a.id_acd = idnumacd AND fentradacampana::DATE BETWEEN a.dt_start AND a.dt_end
LEFT JOIN origin_periods o ON o.name = upper(trim(desorigen, ' '))
    AND fentradacampana::DATE BETWEEN o.dt_start AND o.dt_end
LEFT JOIN (FROM acd_periods WHERE phone_number <> 'X' AND acd_code NOT LIKE '6%') d
    ON d.phone_number = if(campania = 'SP_RcvAbandoned', tr_num_900, NULL)
    AND fentradacampana::DATE BETWEEN d.dt_start AND d.dt_end
UNION ALL BY NAME
SELECT 'J' AS source_table,
    try_cast(sign(perfildirectorio) * ((abs(perfildirectorio)::HUGEINT + 5000000000000)
        // 10000000000000) AS BIGINT) AS id_easy_code,
    descrct AS campaign_name, fentradacampana AS dh_campaign_entry,
    upper(trim(origeninternet, ' ')) AS ds_origin,
    [tfnpantalla_e] AS phones, fentradacampana AS third_criteria, true AS unrouted, o
FROM web_forms
LEFT JOIN origin_periods o ON o.name = upper(trim(origeninternet, ' '))
    AND fentradacampana::DATE BETWEEN o.dt_start AND o.dt_end

SELECT 'I' AS source_table, id_easycode AS id_easy_code, idprospecto AS id_prospect,
    bi_campana AS campaign_name, fentradacampana AS dh_campaign_entry,
    tfncontacto1 AS first_phone_contact, tfncontacto2 AS second_phone_contact,
    tfnpantalla AS screen_phone_number, coalesce(fentradacampana, momento) AS third_criteria,
    NULL AS last_result
FROM inbound_calls
UNION ALL
SELECT 'O', id_easycode, NULL, bi_campana, ct_visita, ct_tfno_contacto1, ct_tfno_contacto2, NULL,
    coalesce(horaprimerallamada, moment), NULL
FROM outbound_calls
UNION ALL
SELECT '8', perfildirectorio, idprospecto, scampanacreacionprospecto, fentradacampana,
    tfncontacto1, tfncontacto2, tfnpantalla, fentradacampana, ultimoresult
FROM dialer_contacts
UNION ALL
SELECT 'J', try_cast(sign(perfildirectorio) * ((abs(perfildirectorio)::HUGEINT + 5000000000000)
        // 10000000000000) AS BIGINT),
    NULL, descrct, fentradacampana, NULL, NULL, tfnpantalla_e, fentradacampana, NULL
FROM web_forms

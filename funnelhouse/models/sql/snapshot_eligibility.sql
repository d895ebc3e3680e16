SELECT p.id_prospect, p.opportunity_number, prospect_status, p.cost_center
FROM prospect_current_state p
JOIN prospect_cost_center k ON k.id_prospect = p.id_prospect
WHERE contains(ds_acd, 'RESTD') AND NOT contains(ds_acd, 'TELEC')
    AND EXISTS (
        FROM acd_periods
        WHERE upper(trim(name, ' ')) = ds_acd
            AND dh_prospect_creation::DATE BETWEEN dt_start AND dt_end
            AND (acd_code IN ('66189', '66245', '61936', '66401', '66131', '66133', '66134',
                '66166', '66152', '66109', '66186', '66100', '66060', '63926', '66330', '48153',
                'OFFLINE TE', 'OFFLINE AL', 'OFFLINE SG', 'OFFLINE PL', 'MAPFRE OFF')) IS NOT TRUE)
    AND NOT regexp_matches(ds_origin, 'CAIXA|MAPFRE|^VISITA TMK ANDORRA$')
    AND NOT regexp_matches(upper(assigned_user), 'CAIXA|RAINBO|^CENRBE$')
    AND CASE WHEN p.cost_center IN ('78', '92', '920', '952', '98') THEN false
        WHEN p.cost_center IS NULL OR p.cost_center IN ('892', '895')
            THEN is_tlvanu_flg = 1 OR upper(assigned_user) IN ('TLVANU', 'TLVCKO')
        ELSE true END
    AND CASE WHEN prospect_status = 'INSTALLED' OR closing_reason = 'Instalada' THEN true
        WHEN contains(upper(segment_subtype), 'COMUNIDAD') THEN false
        WHEN closing_reason IN ('Error / Equivocacion', 'Duplicado', 'Anulada por Gerente',
            'Anulada por Telemarketing') THEN false
        ELSE true END

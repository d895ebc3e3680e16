WITH roles AS (
    SELECT *, struct(dh_visit_crea IS NULL, dh_visit_crea) AS earliest,
        TIMESTAMP_NTZ '1970-01-01' - dh_visit_crea AS latest,
        if(contains(upper(creating), {campaigns.REFERRAL_WORD}), referring, creating) AS credited
    FROM (SELECT {campaigns.TYPED_PROFILE:sql} FROM {tables[contact_profiles]:sql})
    LATERAL VIEW stack(2, true, own_id, false, related_id) AS is_own, id_prospect
),
bids AS (
    SELECT id_prospect,
        min(struct(earliest, creating AS campaign, dh_visit_crea))
            FILTER (WHERE NOT is_own AND creating IS NOT NULL) AS related,
        min(struct(earliest, credited IS NULL, credited AS campaign, dh_visit_crea))
            FILTER (WHERE is_own AND creating IS NOT NULL) AS first,
        min(struct(earliest, original AS campaign, dh_visit_crea))
            FILTER (WHERE is_own AND NOT contains(upper(original), {campaigns.REFERRAL_WORD}))
            AS second,
        min(struct(latest, handling AS campaign, dh_visit_crea))
            FILTER (WHERE is_own AND handling IS NOT NULL) AS fourth
    FROM roles WHERE id_prospect IS NOT NULL GROUP BY id_prospect
),
listings AS (
    SELECT id_prospecto AS id_prospect, min(campana_crea_real) AS listed
    FROM {tables[prospect_campaigns]:sql} GROUP BY 1
),
desks AS (
    SELECT upper(matricula) AS id_user, min(campania_actual) AS desk
    FROM {tables[call_agents]:sql} WHERE ln <> {campaigns.EXCLUDED_AGENT_LINE} GROUP BY 1
),
desk_campaigns AS (
    SELECT campana AS desk, min(campana_altitude) AS agent_campaign
    FROM {tables[campaign_lists]:sql} WHERE list_name = 'desks' GROUP BY 1
)
SELECT prospects.*,
    coalesce(related.campaign, first.campaign, second.campaign, listed, fourth.campaign,
        agent_campaign, {campaigns.UNIDENTIFIED_CAMPAIGN}) AS campaign_creation,
    coalesce(related.dh_visit_crea, first.dh_visit_crea, second.dh_visit_crea, fourth.dh_visit_crea)
        AS dh_visit_crea
FROM ({prospects:sql}) prospects
LEFT JOIN bids USING (id_prospect)
LEFT JOIN listings USING (id_prospect)
LEFT JOIN desks ON id_user = upper(booker_user)
LEFT JOIN desk_campaigns USING (desk)

WITH choices AS (
    FROM campaign_criteria
    UNION ALL
    SELECT id_prospecto, 'listed', campana_crea_real, NULL FROM prospect_campaigns
    UNION ALL
    SELECT id_prospect, 'agent', campaign, NULL FROM agent_default_campaign
), ranked AS (
    SELECT *, list_position(['related', 'first', 'second', 'listed', 'fourth', 'agent'], criterion)
        AS priority
    FROM choices
)
SELECT opportunity_number, id_prospect,
    coalesce(any_value(campaign ORDER BY priority, campaign), 'No Identificado')
        AS campaign_creation,
    any_value(dh_visit_crea ORDER BY priority) AS dh_visit_crea
FROM lifecycle_status
LEFT JOIN ranked USING (id_prospect)
GROUP BY ALL

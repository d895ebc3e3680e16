SELECT id_prospect, cause, count(*) AS matches
FROM (
    SELECT id_prospect, 'acd_overlap' AS cause
    FROM prospect_current_state
    JOIN acd_periods ON upper(trim(name, ' ')) = ds_acd
        AND dh_prospect_creation::DATE BETWEEN dt_start AND dt_end
    UNION ALL
    SELECT id_prospecto, 'listed_campaign' FROM prospect_campaigns
    UNION ALL
    SELECT id_prospect, 'due_to_opp' FROM overlap_closure_pairs
)
SEMI JOIN lifecycle_status USING (id_prospect)
GROUP BY ALL
HAVING count(*) > 1

WITH quarters AS (
    SELECT date_trunc('quarter', dh_prospect_creation)::DATE AS quarter, c.campaign_creation,
        count(*) AS prospects, count(*) FILTER (prospect_status = 'INSTALLED') AS installed
    FROM campaign_creation c
    JOIN lifecycle_status USING (id_prospect)
    WHERE dh_prospect_creation IS NOT NULL
    GROUP BY ALL
)
SELECT q.*, q.installed / q.prospects AS install_rate,
    q.installed / nullif(sum(q.installed) OVER (PARTITION BY q.quarter), 0) AS install_share,
    q.installed - coalesce(earlier.installed, 0) AS installed_change
FROM quarters q
LEFT JOIN quarters earlier ON earlier.campaign_creation = q.campaign_creation
    AND earlier.quarter + INTERVAL 3 MONTHS = q.quarter

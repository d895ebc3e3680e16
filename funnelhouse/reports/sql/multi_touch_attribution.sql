WITH distinct_touches AS (
    SELECT DISTINCT id_prospect, dh_campaign_entry, channel_cdm
    FROM (FROM lead_match_by_code UNION ALL FROM lead_match_by_prospect)
    WHERE dh_campaign_entry <= dh_prospect_creation AND id_prospect IN (
        SELECT id_prospect FROM lifecycle_status WHERE prospect_status = 'INSTALLED')
), numbered AS (
    SELECT channel_cdm, count(*) OVER (PARTITION BY id_prospect) AS total,
        row_number() OVER (PARTITION BY id_prospect ORDER BY dh_campaign_entry, channel_cdm) AS nth
    FROM distinct_touches
)
SELECT channel_cdm, count(*) AS touches, count(*) FILTER (nth = 1) AS first_touch,
    count(*) FILTER (nth = total) AS last_touch, sum(1 / total) AS linear_credit
FROM numbered
GROUP BY ALL

WITH judged AS (
    SELECT *, EXISTS (FROM prospect_codes p WHERE p.code = l.id_easy_code
        AND dh_prospect_creation
            BETWEEN dh_campaign_entry AND dh_campaign_entry + INTERVAL 100 DAYS) AS converts
    FROM eligible_leads l
    WHERE dh_campaign_entry IS NOT NULL
)
SELECT date_trunc('month', dh_campaign_entry)::DATE AS month, channel_cdm, count(*) AS leads,
    count(DISTINCT id_easy_code) AS people,
    count(DISTINCT id_easy_code) FILTER (converts) AS converted,
    converted / people AS conversion_rate
FROM judged
GROUP BY month, channel_cdm

WITH seen AS (SELECT id_prospect, list(DISTINCT feed) AS feeds FROM typed_events GROUP BY ALL)
SELECT date_trunc('month', p.dh_prospect_creation)::DATE AS month, source_cdm, channel_cdm,
    count(*) AS prospects,
    count(*) FILTER ('booked' IN feeds) AS booked,
    count(*) FILTER ('assigned' IN feeds) AS assigned,
    count(*) FILTER ('offer_sent' IN feeds) AS offered,
    count(*) FILTER ('installed' IN feeds) AS installed,
    installed / prospects AS install_rate
FROM lifecycle_status p
JOIN seen USING (id_prospect)
LEFT JOIN lead_attribution USING (id_prospect)
GROUP BY month, source_cdm, channel_cdm

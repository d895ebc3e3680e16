SELECT p.id_prospect, p.opportunity_number, p.dh_prospect_creation, m.* EXCLUDE (phone, criteria),
    first(m.phone ORDER BY criteria, m.phone) AS phone, min(criteria) AS criteria
FROM prospect_codes p
JOIN household_phones h ON h.id_easy_code = p.code
JOIN lead_phone_mentions m ON m.phone = h.phone AND m.id_easy_code IS DISTINCT FROM p.code
WHERE p.id_prospect IN (SELECT id_prospect FROM opportunity_acds)
    AND p.dh_prospect_creation BETWEEN third_criteria AND third_criteria + INTERVAL 100 DAYS
GROUP BY ALL

WITH given AS (
    SELECT DISTINCT id_prospecto AS id_prospect,
        regexp_replace(telefono, '[^0-9]', '', 'g') AS phone
    FROM prospect_phones
    WHERE id_prospecto <> 0
), uses AS (
    SELECT DISTINCT id_easy_code, regexp_replace(
        unnest([screen_phone_number, first_phone_contact, second_phone_contact]), '[^0-9]', '', 'g')
        AS phone
    FROM contacts_unified
    WHERE id_easy_code <> 0
), owners AS MATERIALIZED (
    SELECT DISTINCT id_prospect, opportunity_number, dh_prospect_creation, phone
    FROM opportunity_acds
    JOIN given USING (id_prospect)
    ANTI JOIN (SELECT phone FROM given GROUP BY phone HAVING count(*) > 10) dealers USING (phone)
    ANTI JOIN (SELECT phone FROM uses GROUP BY phone HAVING count(*) > 10) boards USING (phone)
    WHERE length(phone) >= 9 AND trim(phone, '0') <> ''
)
SELECT p.id_prospect, p.opportunity_number, p.dh_prospect_creation, m.* EXCLUDE (phone, criteria),
    first(m.phone ORDER BY criteria, m.phone) AS phone, min(criteria) AS criteria
FROM owners p
JOIN lead_phone_mentions m ON m.phone = p.phone
WHERE p.dh_prospect_creation BETWEEN third_criteria AND third_criteria + INTERVAL 100 DAYS
GROUP BY ALL

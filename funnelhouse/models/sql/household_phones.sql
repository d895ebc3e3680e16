-- Each contact code with its real phone numbers, leaving out switchboards.
WITH uses AS (
    SELECT DISTINCT id_easy_code, regexp_replace(
        unnest([screen_phone_number, first_phone_contact, second_phone_contact]), '[^0-9]', '', 'g')
        AS phone
    FROM contacts_unified
    WHERE id_easy_code <> 0
)
SELECT *
FROM uses
WHERE length(phone) >= 9 AND trim(phone, '0') <> ''
QUALIFY count(*) OVER (PARTITION BY phone) <= 10

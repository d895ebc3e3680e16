WITH marked AS (
    SELECT perfildirectorio AS id_easy_code, fentradacampana AS contacted, campania,
        contacted > lag(contacted) OVER (PARTITION BY perfildirectorio ORDER BY contacted)
            + INTERVAL 30 MINUTES AS after_quiet
    FROM dialer_contacts
    WHERE perfildirectorio <> 0 AND fentradacampana IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_quiet) OVER (PARTITION BY id_easy_code ORDER BY contacted)
        AS episode
    FROM marked
)
SELECT id_easy_code, min(contacted) AS first_contact, max(contacted) AS last_contact,
    count(*) AS contacts, count(*) FILTER (campania = 'SP_RcvAbandoned') AS abandoned
FROM numbered
GROUP BY id_easy_code, episode

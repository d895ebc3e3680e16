WITH bookers AS (
    SELECT date_trunc('month', dh_visit_appointment)::DATE AS month,
        upper(trim(booker_user, ' ')) AS booker, count(*) AS visits,
        count(*) FILTER (prospect_status = 'INSTALLED') AS installed
    FROM prospect_current_state
    WHERE booker <> '' AND year(dh_visit_appointment) > 1980
    GROUP BY ALL
)
SELECT month,
    (row_number() OVER (PARTITION BY month ORDER BY installed DESC, visits, booker))::INTEGER
        AS place,
    booker, visits, installed, installed / visits AS install_rate
FROM bookers
QUALIFY place <= 10

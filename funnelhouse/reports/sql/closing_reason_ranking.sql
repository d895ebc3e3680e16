WITH reasons AS (
    SELECT cost_center, upper(trim(split_part(closing_reason, ':', 1), ' ')) AS reason,
        count(*) AS prospects
    FROM prospect_current_state
    WHERE prospect_status <> 'INSTALLED' AND reason <> ''
    GROUP BY ALL
)
SELECT cost_center,
    (row_number() OVER (PARTITION BY cost_center ORDER BY prospects DESC, reason))::INTEGER
        AS place,
    reason, prospects, prospects / sum(prospects) OVER (PARTITION BY cost_center) AS share
FROM reasons
QUALIFY place <= 5

WITH outcomes AS (
    SELECT source_table, date_trunc('month', day)::DATE AS month,
        CASE WHEN coalesce(idnumacd, 0) = 0 THEN 'no_code'
            WHEN idnumacd NOT IN (SELECT id_acd FROM acd_periods) THEN 'unknown_code'
            WHEN day IS NULL THEN 'no_time'
            ELSE (SELECT CASE count(*) WHEN 0 THEN 'not_valid' WHEN 1 THEN 'matched'
                    ELSE 'ambiguous' END
                FROM acd_periods WHERE id_acd = idnumacd AND day BETWEEN dt_start AND dt_end)
        END AS outcome
    FROM routed_calls
)
SELECT source_table, month, outcome, count(*) AS calls,
    count(*) / sum(count(*)) OVER (PARTITION BY source_table, month) AS share
FROM outcomes
GROUP BY source_table, month, outcome

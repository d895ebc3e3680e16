WITH first_load AS (
    SELECT id_prospect, dh_last_modification FROM lifecycle_status_before_20241001
), second_load AS (
    FROM first_load
    UNION ALL
    SELECT id_prospect, dh_last_modification FROM lifecycle_status
    WHERE dh_last_modification
        > (SELECT coalesce(max(dh_last_modification), '1900-01-01') FROM first_load)
), contents AS (
    SELECT 1 AS loads, count(*) AS stored_rows, max(dh_last_modification) AS watermark
    FROM first_load
    UNION ALL
    SELECT 2, count(DISTINCT id_prospect), max(dh_last_modification) FROM second_load
)
SELECT phase, table_name, status, if(status = 'OK', stored_rows, NULL) AS total_rows,
    if(status = 'KO', 'Execution interrupted unexpectedly', NULL) AS error_message,
    stored_rows, watermark
FROM (VALUES
    ('first', 'visit_fact', 'OK', 1), ('first', 'visit_criteria_fact', 'OK', 1),
    ('stopped', 'visit_fact', 'OK', 2), ('stopped', 'visit_criteria_fact', 'PENDING', 1),
    ('cleaned', 'visit_fact', 'OK', 2), ('cleaned', 'visit_criteria_fact', 'KO', 1),
    ('restarted', 'visit_fact', 'OK', 2), ('restarted', 'visit_criteria_fact', 'OK', 2)
) phases (phase, table_name, status, loads)
JOIN contents USING (loads)

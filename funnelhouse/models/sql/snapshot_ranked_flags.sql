WITH ranked AS (
    SELECT *,
        if(id_unique_intender IS NULL, 1, row_number() OVER (
            PARTITION BY id_unique_intender ORDER BY dh_prospect_creation, id_prospect))::INTEGER
            AS num_row_id,
        if(num_row_id = 1 OR prospect_status = 'INSTALLED', 'S', 'N') AS counts,
        num_row_id > 1 AND prospect_status = 'INSTALLED'
            AND datediff('month', dh_prospect_creation, dh_last_modification) > 0 AS moved
    FROM snapshot_criteria
)
SELECT id_prospect, id_unique_intender, prospect_status, num_row_id,
    counts AS is_foto, if(moved, dh_last_modification, dh_foto) AS dh_foto,
    counts AS is_foto_online, if(moved, dh_last_modification, dh_foto_online) AS dh_foto_online
FROM ranked

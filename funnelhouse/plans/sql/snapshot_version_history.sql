-- A version is a stretch of consecutive runs in which a prospect has the same values.
SELECT id_prospect, row_number() OVER (PARTITION BY id_prospect ORDER BY min(run))::INT AS version,
    prospect_status, cost_center, dh_foto, dh_foto_online,
    min(run) AS from_run, nullif(max(run) + 1, 5) AS to_run
FROM (
    SELECT *, run - row_number() OVER (
        PARTITION BY id_prospect, prospect_status, cost_center, dh_foto, dh_foto_online
        ORDER BY run) AS stretch
    FROM (
        SELECT *, 1 AS run FROM snapshot_criteria_before_20241001
        UNION ALL SELECT *, 2 FROM snapshot_criteria_before_20241101
        UNION ALL SELECT *, 3 FROM snapshot_criteria_before_20241201
        UNION ALL SELECT *, 4 FROM snapshot_criteria
    )
)
GROUP BY id_prospect, prospect_status, cost_center, dh_foto, dh_foto_online, stretch

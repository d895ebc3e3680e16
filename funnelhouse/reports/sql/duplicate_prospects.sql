SELECT id_prospect, id_unique_intender, lag(id_prospect) OVER person AS previous_prospect,
    lag(prospect_status) OVER person AS previous_status,
    (epoch_us(dh_prospect_creation) - epoch_us(lag(dh_prospect_creation) OVER person)) / 3600e6
        AS gap_hours,
    coalesce(closing_reason = 'Duplicado', false) AS closed_as_duplicate
FROM prospect_current_state
WHERE trim(id_unique_intender, ' ') <> '' AND dh_prospect_creation IS NOT NULL
WINDOW person AS (PARTITION BY id_unique_intender ORDER BY dh_prospect_creation, id_prospect)
QUALIFY gap_hours <= 720

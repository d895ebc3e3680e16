SELECT unnest(['visit_fact', 'visit_criteria_fact']) AS table_name, 'OK' AS status,
    count(*) AS total_rows, NULL::VARCHAR AS error_message, 'dev' AS target_name,
    count(channel_cdm) AS attributed_rows, count(is_foto_criteria) AS snapshot_rows,
    max(dh_last_modification) AS watermark
FROM prospect_consolidated

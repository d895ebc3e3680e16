WITH key_values AS (
    SELECT feed AS source,
        unnest(['opportunity_number', 'number_integration_id', 'installation_code']) AS column_name,
        unnest([opportunity_number, number_integration_id, installation_code]) AS key_value
    FROM opportunity_events
    UNION ALL
    SELECT 'staff_users', unnest(['matricula', 'usr_matricula_responsable']),
        unnest([matricula, usr_matricula_responsable])
    FROM staff_users
), declared (sources, column_name, test) AS (VALUES
    (['created', 'booked', 'assigned', 'updated', 'offer_sent', 'installed', 'closed'],
        'opportunity_number', 'not_null'),
    (['created'], 'opportunity_number', 'unique'),
    (['booked', 'assigned', 'offer_sent'], 'number_integration_id', 'not_null'),
    (['installed'], 'installation_code', 'not_null'),
    (['staff_users'], 'matricula', 'not_null'),
    (['staff_users'], 'matricula', 'unique'),
    (['staff_users'], 'usr_matricula_responsable', 'not_null')
), faults AS (
    SELECT source, column_name, 'not_null' AS test FROM key_values WHERE key_value IS NULL
    UNION ALL
    SELECT source, column_name, 'unique' FROM key_values WHERE key_value IS NOT NULL
    GROUP BY source, column_name, key_value HAVING count(*) > 1
)
SELECT source, column_name, test, count(faults.test) AS failures, count(faults.test) = 0 AS passed
FROM (SELECT unnest(sources) AS source, column_name, test FROM declared)
LEFT JOIN faults USING (source, column_name, test)
GROUP BY ALL

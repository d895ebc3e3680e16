WITH key_values AS (
    SELECT unnest(['id_prospect', 'opportunity_number']) AS key_column,
        unnest([id_prospect::VARCHAR, opportunity_number]) AS key_value
    FROM prospect_current_state
), declared (model, column_name, tests) AS (VALUES
    ('prospect_cost_center', 'id_prospect', ['not_null', 'unique']),
    ('prospect_current_state', 'id_prospect', ['not_null', 'unique']),
    ('prospect_current_state', 'opportunity_number', ['not_null', 'unique']),
    ('visit_fact', 'id_prospect', ['not_null']),
    ('visit_fact', 'opportunity_number', ['not_null']),
    ('visit_criteria_fact', 'id_prospect', ['not_null']),
    ('visit_criteria_fact', 'opportunity_number', ['not_null'])
), faults AS (
    SELECT key_column, 'not_null' AS failed FROM key_values WHERE key_value IS NULL
    UNION ALL
    SELECT key_column, 'unique' FROM key_values WHERE key_value IS NOT NULL
    GROUP BY key_column, key_value HAVING count(*) > 1
)
SELECT model, column_name, test, count(failed) AS failures, count(failed) = 0 AS passed
FROM (SELECT model, column_name, unnest(tests) AS test FROM declared)
LEFT JOIN faults ON key_column = column_name AND failed = test
GROUP BY ALL

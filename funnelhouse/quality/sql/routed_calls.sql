-- The calls that carry an ACD id.
SELECT 'I' AS source_table, idnumacd, desorigen, fentradacampana::DATE AS day FROM inbound_calls
UNION ALL
SELECT '8', idnumacd, desorigen, fentradacampana::DATE FROM dialer_contacts

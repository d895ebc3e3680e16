SELECT date_trunc('month', dh_prospect_creation)::DATE AS cohort, week, count(*) AS prospects,
    count(*) FILTER (dh_installation::DATE - dh_prospect_creation::DATE < 7 * week) AS installed,
    installed / prospects AS installed_share
FROM (SELECT *, unnest(generate_series(1, 26))::INTEGER AS week FROM prospect_current_state)
WHERE dh_prospect_creation IS NOT NULL
GROUP BY cohort, week

SELECT ['month_center', 'month', 'center', 'total'][grouping(month, cost_center) + 1] AS level,
    month, cost_center, count(*) AS visits,
    count(*) FILTER (prospect_status = 'INSTALLED') AS installed,
    count(DISTINCT id_unique_intender) AS persons
FROM (SELECT *, date_trunc('month', dh_foto)::DATE AS month FROM snapshot_criteria)
GROUP BY CUBE (month, cost_center)

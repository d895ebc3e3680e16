FROM acd_periods UNION ALL BY NAME FROM origin_periods

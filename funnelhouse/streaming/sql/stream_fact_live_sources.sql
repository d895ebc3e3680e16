SELECT * FROM visit_criteria_with_next_masters

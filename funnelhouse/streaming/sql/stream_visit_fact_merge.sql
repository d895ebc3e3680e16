SELECT * FROM visit_criteria

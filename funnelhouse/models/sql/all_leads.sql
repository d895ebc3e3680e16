SELECT * EXCLUDE (third_criteria, phones) FROM leads_with_phones

SELECT * FROM all_leads WHERE source_table = 'O'

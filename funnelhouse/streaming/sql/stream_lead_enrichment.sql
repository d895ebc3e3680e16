SELECT * FROM inbound_leads

SELECT * EXCLUDE (line_no, modified_at, routing_key) FROM $csv_alarms

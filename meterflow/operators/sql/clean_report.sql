SELECT * EXCLUDE (report_id, delivered_at, parsed_time) FROM $cleaned_rows

SELECT * EXCLUDE (delivered_at, parsed_time) FROM $cleaned_rows

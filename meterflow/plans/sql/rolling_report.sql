SELECT * EXCLUDE (report_id, delivered_at, parsed_time)
FROM $cleaned_rows
WHERE parsed_time >= DATE '2024-02-26' AND parsed_time < DATE '2024-03-04'

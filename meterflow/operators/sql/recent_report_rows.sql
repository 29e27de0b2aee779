SELECT * EXCLUDE (blank_column, blank_rate, parsed_flow, parsed_time, parsed_rate)
FROM $judged_rows
WHERE parsed_time >= DATE '2024-03-15' - 49 AND parsed_time < DATE '2024-03-15'

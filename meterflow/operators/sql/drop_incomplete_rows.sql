SELECT * EXCLUDE (blank_column, blank_rate, parsed_flow, parsed_time, parsed_rate)
FROM $judged_rows
WHERE blank_column IS NULL

-- Complete rows as they come back from a CSV report, with their delivery and their parsed time.
SELECT * EXCLUDE (blank_column, blank_rate, parsed_flow, parsed_rate)
    REPLACE (
        nullif(register_number, '') AS register_number,
        nullif(current_leak_start_date, '') AS current_leak_start_date,
        if(blank_rate, '0.0', current_leak_rate) AS current_leak_rate
    )
FROM $judged_rows
WHERE blank_column IS NULL

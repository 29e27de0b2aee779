SELECT * EXCLUDE (blank_column, blank_rate, parsed_flow, parsed_time, parsed_rate)
    REPLACE (if(blank_rate, '0.0', current_leak_rate) AS current_leak_rate)
FROM $judged_rows

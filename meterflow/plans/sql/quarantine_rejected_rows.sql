SELECT * EXCLUDE (blank_column, blank_rate, parsed_flow, parsed_time, parsed_rate),
    if(blank_column IS NULL, 'invalid', 'blank') AS reason,
    CASE
        WHEN blank_column IS NOT NULL THEN blank_column
        WHEN parsed_flow IS NULL THEN 'flow'
        WHEN parsed_time IS NULL THEN 'flow_time'
        WHEN parsed_rate IS NULL THEN 'current_leak_rate'
    END AS bad_column
FROM $judged_rows
WHERE bad_column IS NOT NULL

SELECT * EXCLUDE (blank_column, blank_rate, parsed_flow, parsed_time, parsed_rate)
    REPLACE (
        parsed_flow AS flow,
        parsed_time AS flow_time,
        parsed_rate AS current_leak_rate,
        CASE WHEN regexp_matches(register_number, '[^\p{Z}\t-\r\x1c-\x1f\x85]')
            THEN register_number
        END AS register_number,
        CASE WHEN regexp_matches(current_leak_start_date, '[^\p{Z}\t-\r\x1c-\x1f\x85]')
            THEN current_leak_start_date
        END AS current_leak_start_date
    )
FROM $judged_rows
WHERE blank_column IS NULL
    AND parsed_flow IS NOT NULL AND parsed_time IS NOT NULL AND parsed_rate IS NOT NULL

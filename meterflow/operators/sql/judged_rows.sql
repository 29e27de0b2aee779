-- Each delivered row with its first blank required column and its parsed values, null if invalid.
SELECT
    *,
    CASE
        WHEN regexp_matches(account_id, '[^\p{Z}\t-\r\x1c-\x1f\x85]') IS NOT TRUE
            THEN 'account_id'
        WHEN regexp_matches(meter_id, '[^\p{Z}\t-\r\x1c-\x1f\x85]') IS NOT TRUE
            THEN 'meter_id'
        WHEN regexp_matches(location_name, '[^\p{Z}\t-\r\x1c-\x1f\x85]') IS NOT TRUE
            THEN 'location_name'
        WHEN regexp_matches(endpoint_sn, '[^\p{Z}\t-\r\x1c-\x1f\x85]') IS NOT TRUE
            THEN 'endpoint_sn'
        WHEN regexp_matches(flow, '[^\p{Z}\t-\r\x1c-\x1f\x85]') IS NOT TRUE
            THEN 'flow'
        WHEN regexp_matches(flow_unit, '[^\p{Z}\t-\r\x1c-\x1f\x85]') IS NOT TRUE
            THEN 'flow_unit'
        WHEN regexp_matches(flow_time, '[^\p{Z}\t-\r\x1c-\x1f\x85]') IS NOT TRUE
            THEN 'flow_time'
        WHEN regexp_matches(encoder_read, '[^\p{Z}\t-\r\x1c-\x1f\x85]') IS NOT TRUE
            THEN 'encoder_read'
        WHEN regexp_matches(meter_sn, '[^\p{Z}\t-\r\x1c-\x1f\x85]') IS NOT TRUE
            THEN 'meter_sn'
        WHEN regexp_matches(register_resolution, '[^\p{Z}\t-\r\x1c-\x1f\x85]') IS NOT TRUE
            THEN 'register_resolution'
        WHEN regexp_matches(endpoint_status, '[^\p{Z}\t-\r\x1c-\x1f\x85]') IS NOT TRUE
            THEN 'endpoint_status'
        WHEN regexp_matches(battery_level, '[^\p{Z}\t-\r\x1c-\x1f\x85]') IS NOT TRUE
            THEN 'battery_level'
        WHEN regexp_matches(signal_strength, '[^\p{Z}\t-\r\x1c-\x1f\x85]') IS NOT TRUE
            THEN 'signal_strength'
    END AS blank_column,
    regexp_matches(current_leak_rate, '[^\p{Z}\t-\r\x1c-\x1f\x85]') IS NOT TRUE AS blank_rate,
    CASE WHEN regexp_full_match(flow, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(flow AS DECIMAL(20, 6))
    END AS parsed_flow,
    CASE WHEN regexp_full_match(flow_time, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d(:\d\d)? *')
        THEN try_cast(trim(flow_time, ' ') AS TIMESTAMP)
    END AS parsed_time,
    CASE
        WHEN blank_rate THEN 0
        WHEN regexp_full_match(current_leak_rate, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(current_leak_rate AS DECIMAL(20, 6))
    END AS parsed_rate
FROM report_rows

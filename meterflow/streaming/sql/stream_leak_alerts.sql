SELECT
    meter_id,
    try_cast(trim(current_leak_start_date, ' ') AS TIMESTAMP) AS leak_start,
    account_id,
    delivered_at AS alerted_at,
    flow_time AS first_flow_time,
    current_leak_rate AS leak_rate,
    date_diff('microsecond', leak_start, delivered_at) / 1e6 / 3600 AS delay_hours
FROM $typed_readings
WHERE current_leak_rate > 0 AND leak_start IS NOT NULL AND regexp_full_match(
    current_leak_start_date, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d(:\d\d)? *'
)
QUALIFY row_number() OVER (
    PARTITION BY meter_id, leak_start
    ORDER BY delivered_at, flow_time, current_leak_rate, account_id
) = 1

WITH flags AS (
    SELECT meter_id, try_cast(trim(current_leak_start_date, ' ') AS TIMESTAMP) AS leak_start,
        flow_time, max(current_leak_rate) AS rate
    FROM stored_readings
    WHERE meter_id IS NOT NULL AND flow_time IS NOT NULL AND current_leak_rate > 0
        AND leak_start IS NOT NULL AND regexp_full_match(
            current_leak_start_date, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d(:\d\d)? *'
        )
    GROUP BY ALL
),
latest AS (SELECT meter_id, max(flow_time) AS latest_time FROM stored_readings GROUP BY ALL)
SELECT meter_id, leak_start, min(flow_time) AS first_seen, max(flow_time) AS last_seen,
    count(*) AS readings, max(rate) AS peak_rate, sum(rate) / 4 AS lost_gallons,
    bool_or(flow_time = latest_time) AS ongoing
FROM flags JOIN latest USING (meter_id)
GROUP BY ALL

-- `readings`, which the including statement defines, in the 17-column layout.
-- The zone's offset of a day earlier is used unless only the offset of a day later fits the time.
WITH zoned AS (
    SELECT
        readings.*,
        coalesce(zones.name, 'America/New_York') AS zone,
        timezone('UTC', timezone(zone, flow_time - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS by_old,
        timezone('UTC', timezone(zone, flow_time + INTERVAL 1 DAY)) - INTERVAL 1 DAY AS by_new
    FROM readings
    LEFT JOIN meters USING (meter_id)
    LEFT JOIN pg_timezone_names() AS zones ON zones.name = service_point_timezone
)
SELECT
    flow_time AS business_date,
    account_id AS plant_id,
    'Good' AS quality,
    location_name AS short_name,
    CASE
        WHEN timezone(zone, timezone('UTC', by_old)) <> flow_time
            AND timezone(zone, timezone('UTC', by_new)) = flow_time
        THEN by_new ELSE by_old
    END::TEXT AS utc_text,
    flow::DOUBLE AS tag_value,
    DATE '2024-03-28' AS data_load_date,
    account_id || '.' || meter_id AS itemfqn,
    encoder_read, register_resolution, endpoint_status, battery_level, signal_strength,
    current_leak_start_date,
    regexp_replace(rtrim(current_leak_rate::TEXT, '0'), '\.\z', '.0') AS current_leak_rate,
    register_number,
    meter_sn
FROM zoned

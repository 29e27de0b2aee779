-- A repeated wall time is read as its second pass, so the instant an hour earlier reads the same.
WITH passes AS (
    SELECT DISTINCT r.account_id, r.location_name, flow_time, meter_id, register_number,
        encoder_read, flow, coalesce(zones.name, 'America/New_York') AS zone
    FROM $typed_readings AS r
    LEFT JOIN meters USING (meter_id)
    LEFT JOIN pg_timezone_names() AS zones ON zones.name = service_point_timezone
    WHERE timezone(zone, timezone(zone, flow_time) - INTERVAL 1 HOUR) = flow_time
    QUALIFY delivered_at = max(delivered_at)
        OVER (PARTITION BY r.account_id, r.location_name, flow_time, meter_id, register_number)
),
lost AS (
    SELECT *
    FROM passes
    QUALIFY row_number() OVER (
        PARTITION BY account_id, location_name, flow_time, meter_id, register_number
        ORDER BY flow DESC
    ) > 1
)
SELECT account_id, location_name, flow_time::DATE AS flow_date, count(*) AS lost_readings,
    sum(flow)::DOUBLE AS lost_gallons
FROM lost
GROUP BY ALL

WITH states AS (
    SELECT endpoint_sn, flow_time, meter_id, lower(trim(endpoint_status, ' ')) AS status,
        lower(trim(battery_level, ' ')) AS battery, lower(trim(signal_strength, ' ')) AS signal
    FROM stored_readings
    WHERE endpoint_sn IS NOT NULL AND flow_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY endpoint_sn, flow_time
        ORDER BY meter_id DESC, status DESC, battery DESC, signal DESC
    ) = 1
),
marked AS (
    SELECT *, bool_and(battery = 'low')
        OVER (PARTITION BY endpoint_sn ORDER BY flow_time DESC) AS low_to_the_end
    FROM states
)
SELECT
    endpoint_sn,
    max(flow_time) AS last_seen,
    last(meter_id ORDER BY flow_time) AS meter_id,
    last(status ORDER BY flow_time) AS endpoint_status,
    last(battery ORDER BY flow_time) AS battery_level,
    last(signal ORDER BY flow_time) AS signal_strength,
    count(*) FILTER (status <> 'active') / count(*) AS fault_share,
    count(*) FILTER (signal = 'poor') / count(*) AS poor_signal_share,
    min(flow_time) FILTER (low_to_the_end AND battery = 'low') AS low_battery_since
FROM marked
GROUP BY endpoint_sn

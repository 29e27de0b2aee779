SELECT
    meter_id,
    register_number,
    flow_unit,
    time_bucket(INTERVAL 15 MINUTES, read_time) AS flow_time,
    count(*) AS read_count,
    sum(flow)::DOUBLE AS flow,
    last(endpoint_status ORDER BY read_time, read_id) AS endpoint_status,
    last(battery_level ORDER BY read_time, read_id) AS battery_level,
    last(signal_strength ORDER BY read_time, read_id) AS signal_strength
FROM (SELECT DISTINCT * FROM endpoint_reads)
WHERE meter_id IS NOT NULL AND read_time IS NOT NULL
GROUP BY ALL

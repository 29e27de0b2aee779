SELECT meter_id, flow_time, max(flow) AS flow
FROM stored_readings
WHERE meter_id IS NOT NULL AND flow_time IS NOT NULL AND flow IS NOT NULL
GROUP BY ALL

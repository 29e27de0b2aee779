SELECT account_id, location_name, flow_time, max(flow) AS flow
FROM stored_readings
WHERE account_id IS NOT NULL AND location_name IS NOT NULL
    AND flow_time IS NOT NULL AND flow IS NOT NULL
GROUP BY ALL

SELECT r.account_id, meter_id, flow_time, flow, location_building_type, meter_size,
    service_point_route
FROM stored_readings AS r LEFT JOIN meters USING (meter_id)
WHERE flow_time >= DATE '2023-12-01' AND flow_time < DATE '2024-03-15'

SELECT * FROM stored_readings WHERE flow_time >= DATE '2024-01-01' AND flow_time < DATE '2024-03-15'

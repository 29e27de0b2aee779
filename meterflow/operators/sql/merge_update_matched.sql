SELECT source.*
FROM $latest_readings AS source JOIN stored_readings USING (account_id, location_name, flow_time)

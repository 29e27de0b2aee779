SELECT *
FROM $latest_readings ANTI JOIN stored_readings USING (account_id, location_name, flow_time)

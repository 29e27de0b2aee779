-- The stored readings after an upsert of `source`, which the including statement defines.
SELECT * FROM stored_readings ANTI JOIN source USING (account_id, location_name, flow_time)
UNION ALL
SELECT source.* FROM source LEFT JOIN stored_readings USING (account_id, location_name, flow_time)

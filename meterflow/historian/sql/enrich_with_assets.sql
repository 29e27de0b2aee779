SELECT * EXCLUDE (meter_sn, exact_value)
FROM $parsed_archive LEFT JOIN $latest_assets USING (itemfqn)

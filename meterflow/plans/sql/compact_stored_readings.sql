SELECT *
FROM stored_readings
WHERE account_id IS NOT NULL AND location_name IS NOT NULL AND flow_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id, location_name, flow_time
    ORDER BY
        register_number DESC, meter_id DESC, endpoint_sn DESC, flow DESC, flow_unit DESC,
        encoder_read DESC, meter_sn DESC, register_resolution DESC, endpoint_status DESC,
        battery_level DESC, signal_strength DESC, current_leak_start_date DESC,
        current_leak_rate DESC
) = 1

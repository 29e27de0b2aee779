SELECT * EXCLUDE (delivered_at),
    count(*) OVER (PARTITION BY report_id, account_id, location_name, flow_time) AS source_rows
FROM $typed_readings
QUALIFY row_number() OVER (
    PARTITION BY report_id, account_id, location_name, flow_time
    ORDER BY
        register_number DESC, meter_id DESC, endpoint_sn DESC, flow DESC, flow_unit DESC,
        encoder_read DESC, meter_sn DESC, register_resolution DESC, endpoint_status DESC,
        battery_level DESC, signal_strength DESC, current_leak_start_date DESC,
        current_leak_rate DESC
) = 1

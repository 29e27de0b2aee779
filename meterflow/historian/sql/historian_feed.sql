WITH registers AS (
    SELECT *
    FROM $typed_readings
    QUALIFY row_number() OVER (
        PARTITION BY account_id, meter_id, register_number, flow_time
        ORDER BY
            delivered_at DESC, location_name DESC, endpoint_sn DESC, flow DESC, flow_unit DESC,
            encoder_read DESC, meter_sn DESC, register_resolution DESC, endpoint_status DESC,
            battery_level DESC, signal_strength DESC, current_leak_start_date DESC,
            current_leak_rate DESC
    ) = 1
),
readings AS (
    SELECT * REPLACE (sum(flow) OVER side AS flow)
    FROM registers
    WINDOW side AS (
        PARTITION BY
            account_id || '.' || meter_id, flow_time, register_number IS NOT DISTINCT FROM '2'
    )
    QUALIFY row_number() OVER (side ORDER BY account_id DESC, register_number DESC) = 1
)
SELECT
    (row_number() OVER (
        PARTITION BY itemfqn ORDER BY business_date, register_number IS NOT DISTINCT FROM '2'
    ))::INT AS row_index,
    * EXCLUDE (meter_sn)
FROM $tagged LEFT JOIN $latest_assets USING (itemfqn)

WITH winners AS $latest_readings,
matches AS (
    SELECT account_id, location_name, flow_time, count(*) AS matches, max(t.flow) AS old_flow,
        concat_ws(
            ',',
            max('register_number')
                FILTER (t.register_number IS DISTINCT FROM w.register_number),
            max('meter_id')
                FILTER (t.meter_id IS DISTINCT FROM w.meter_id),
            max('endpoint_sn')
                FILTER (t.endpoint_sn IS DISTINCT FROM w.endpoint_sn),
            max('flow')
                FILTER (t.flow IS DISTINCT FROM w.flow),
            max('flow_unit')
                FILTER (t.flow_unit IS DISTINCT FROM w.flow_unit),
            max('encoder_read')
                FILTER (t.encoder_read IS DISTINCT FROM w.encoder_read),
            max('meter_sn')
                FILTER (t.meter_sn IS DISTINCT FROM w.meter_sn),
            max('register_resolution')
                FILTER (t.register_resolution IS DISTINCT FROM w.register_resolution),
            max('endpoint_status')
                FILTER (t.endpoint_status IS DISTINCT FROM w.endpoint_status),
            max('battery_level')
                FILTER (t.battery_level IS DISTINCT FROM w.battery_level),
            max('signal_strength')
                FILTER (t.signal_strength IS DISTINCT FROM w.signal_strength),
            max('current_leak_start_date')
                FILTER (t.current_leak_start_date IS DISTINCT FROM w.current_leak_start_date),
            max('current_leak_rate')
                FILTER (t.current_leak_rate IS DISTINCT FROM w.current_leak_rate)
        ) AS changes
    FROM winners AS w JOIN stored_readings AS t USING (account_id, location_name, flow_time)
    GROUP BY ALL
)
SELECT
    account_id,
    location_name,
    flow_time,
    CASE WHEN matches IS NULL THEN 'insert' WHEN changes = '' THEN 'unchanged' ELSE 'update' END
        AS merge_action,
    coalesce(matches, 0) AS matched_rows,
    nullif(changes, '') AS changed_columns,
    old_flow,
    flow AS new_flow
FROM winners LEFT JOIN matches USING (account_id, location_name, flow_time)

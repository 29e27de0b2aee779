WITH deliveries AS (
    SELECT account_id, location_name, flow_time, delivered_at,
        last(flow ORDER BY register_number NULLS FIRST, meter_id, endpoint_sn, flow) AS flow
    FROM $typed_readings
    GROUP BY ALL
),
changes AS (
    SELECT *
    FROM deliveries
    QUALIFY flow IS DISTINCT FROM lag(flow)
        OVER (PARTITION BY account_id, location_name, flow_time ORDER BY delivered_at)
)
SELECT account_id, location_name, flow_time, (row_number() OVER history)::INT AS version_no, flow,
    delivered_at AS valid_from, lead(delivered_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY account_id, location_name, flow_time ORDER BY delivered_at)

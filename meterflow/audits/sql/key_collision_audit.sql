WITH sources AS (
    SELECT account_id, location_name, flow_time, register_number, meter_id,
        last(flow ORDER BY delivered_at, flow) AS flow
    FROM $typed_readings
    GROUP BY ALL
),
colliding AS (
    SELECT *, row_number() OVER (same_key ORDER BY register_number DESC, meter_id DESC) = 1 AS kept
    FROM sources
    WINDOW same_key AS (PARTITION BY account_id, location_name, flow_time)
    QUALIFY count(*) OVER same_key > 1
)
SELECT
    account_id,
    location_name,
    count(*) FILTER (kept) AS colliding_keys,
    count(*) FILTER (NOT kept) AS lost_readings,
    (sum(flow) FILTER (kept))::DOUBLE AS kept_gallons,
    (sum(flow) FILTER (NOT kept))::DOUBLE AS lost_gallons
FROM colliding
GROUP BY ALL

WITH source AS (
    SELECT * FROM $latest_readings
    WHERE flow_time >= DATE '2023-12-01' AND flow_time < DATE '2024-03-01'
)
SELECT * FROM $upserted

WITH source AS (
    SELECT * FROM $latest_readings
    WHERE flow_time >= DATE '2024-01-01'
)
SELECT * FROM $upserted

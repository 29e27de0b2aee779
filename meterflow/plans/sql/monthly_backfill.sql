WITH source AS (
    SELECT * FROM $latest_readings
    WHERE flow_time >= DATE '2023-10-31' AND flow_time < DATE '2024-02-29'
)
SELECT * FROM $upserted

WITH source AS $latest_readings
SELECT * FROM $upserted

WITH readings AS $typed_readings
SELECT * FROM $tagged

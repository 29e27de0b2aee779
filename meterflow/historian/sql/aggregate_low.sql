SELECT * FROM $hourly_sides WHERE register_number IS DISTINCT FROM '2'

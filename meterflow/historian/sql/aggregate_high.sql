SELECT * FROM $hourly_sides WHERE register_number = '2'

SELECT * FROM $loaded_table

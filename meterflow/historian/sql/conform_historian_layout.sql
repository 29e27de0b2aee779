SELECT NULL::INT AS row_index, * EXCLUDE (exact_value) FROM $parsed_archive

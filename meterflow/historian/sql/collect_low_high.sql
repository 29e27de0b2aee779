SELECT
    (row_number() OVER (
        PARTITION BY itemfqn ORDER BY business_date, register_number IS NOT DISTINCT FROM '2'
    ))::INT AS row_index,
    *
FROM $hourly_sides

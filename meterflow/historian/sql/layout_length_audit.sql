WITH declared (column_name, declared_length) AS (
    VALUES
        ('plant_id', 7), ('short_name', 38), ('itemfqn', 90), ('register_resolution', 5),
        ('endpoint_status', 8), ('battery_level', 6), ('signal_strength', 6),
        ('current_leak_start_date', 18), ('current_leak_rate', 6), ('register_number', 2),
        ('meter_sn', 11)
),
cells AS (FROM historian_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
SELECT
    column_name,
    declared_length,
    max(length(cell))::INT AS longest,
    count(*) FILTER (length(cell) > declared_length) AS too_long_rows,
    count(DISTINCT cell) FILTER (length(cell) > declared_length) AS too_long_values,
    count(cells.column_name)
        FILTER (regexp_matches(cell, '[^\p{Z}\t-\r\x1c-\x1f\x85]') IS NOT TRUE) AS blank_rows
FROM declared LEFT JOIN cells USING (column_name)
GROUP BY ALL

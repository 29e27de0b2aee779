-- The total of each tag, hour and side, on the row of its latest sample.
SELECT * EXCLUDE (exact_value, hour_start)
    REPLACE (hour_start AS business_date, (sum(exact_value) OVER side)::TEXT::DOUBLE AS tag_value)
FROM (SELECT *, date_trunc('hour', business_date) AS hour_start FROM $sample_rows) AS samples
WINDOW side AS (PARTITION BY itemfqn, hour_start, register_number IS NOT DISTINCT FROM '2')
QUALIFY row_number()
    OVER (side ORDER BY samples.business_date DESC, plant_id DESC, register_number DESC) = 1

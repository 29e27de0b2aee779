SELECT date_trunc('month', parsed_time)::DATE AS window_start,
    * EXCLUDE (report_id, delivered_at, parsed_time)
FROM $cleaned_rows
WHERE parsed_time >= DATE '2023-10-01' AND parsed_time < DATE '2024-04-01'

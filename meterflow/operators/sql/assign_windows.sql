WITH starts AS (
    SELECT unnest([
        '2023-10-30', '2023-11-30', '2023-12-30', '2024-01-30', '2024-02-29', '2024-03-29',
        '2024-04-29'
    ])::DATE AS window_start
)
SELECT *
FROM starts JOIN stored_readings
    ON flow_time >= window_start AND flow_time < window_start + INTERVAL 1 MONTH

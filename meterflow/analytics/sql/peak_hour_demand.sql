WITH readings AS $location_flows,
hours AS (
    SELECT starts.account_id, peak_start, sum(flow) AS gallons, count(*) AS peak_readings
    FROM (SELECT DISTINCT account_id, flow_time AS peak_start FROM readings) AS starts
    JOIN readings ON readings.account_id = starts.account_id
        AND flow_time >= peak_start AND flow_time < peak_start + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT account_id, date_trunc('month', peak_start)::DATE AS month_start, peak_start,
    gallons::DOUBLE AS peak_gallons, peak_readings
FROM hours
QUALIFY row_number()
    OVER (PARTITION BY account_id, month_start ORDER BY gallons DESC, peak_start) = 1

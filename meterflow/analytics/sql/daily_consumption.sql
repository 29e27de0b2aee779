WITH days AS (
    SELECT account_id, location_name, flow_time::DATE AS flow_date, count(*) AS readings,
        sum(flow) AS gallons, max(flow) AS peak_flow,
        first(flow_time ORDER BY flow DESC, flow_time) AS peak_time
    FROM $location_flows
    GROUP BY ALL
)
SELECT
    * REPLACE (gallons::DOUBLE AS gallons),
    (sum(gallons) OVER (
        PARTITION BY account_id, location_name ORDER BY flow_date RANGE INTERVAL 6 DAYS PRECEDING
    ))::DOUBLE AS gallons_7_days
FROM days

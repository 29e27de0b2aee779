SELECT account_id, flow_time::DATE AS flow_date, count(*) AS readings, sum(flow)::DOUBLE AS gallons
FROM $latest_readings
GROUP BY ALL

-- The flows whose percentiles `approx_flow_quantiles` estimates.
SELECT meter_size, date_trunc('month', flow_time)::DATE AS month_start,
    list(flow::DOUBLE ORDER BY flow) AS flows
FROM stored_readings LEFT JOIN meters USING (meter_id)
WHERE flow_time IS NOT NULL AND flow > 0
GROUP BY meter_size, ROLLUP (month_start)

SELECT
    location_building_type,
    isodow(flow_time) >= 6 AS weekend,
    hour(flow_time)::INT AS hour_of_day,
    count(*) AS readings,
    count(DISTINCT meter_id) AS meter_count,
    sum(flow) / count(*) AS mean_flow,
    median(flow::DECIMAL(21, 7))::DOUBLE AS median_flow,
    count(*) FILTER (flow = 0) / count(*) AS idle_share
FROM $meter_flows LEFT JOIN meters USING (meter_id)
GROUP BY ALL

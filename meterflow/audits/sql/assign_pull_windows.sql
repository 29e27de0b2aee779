SELECT request_id, window_start, window_end, count(flow) AS readings,
    count(DISTINCT location_name) AS locations, coalesce(sum(flow), 0)::DOUBLE AS gallons
FROM $request_windows AS w LEFT JOIN $location_flows AS r
    ON r.account_id = w.account_id AND flow_time >= window_start AND flow_time < window_end
GROUP BY ALL

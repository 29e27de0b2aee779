SELECT
    account_id,
    flow_time::DATE AS flow_date,
    count(*) FILTER (s.flow IS NULL) AS only_reported,
    count(*) FILTER (r.flow IS NULL) AS only_stored,
    count(*) FILTER (r.flow = s.flow) AS same_flow,
    count(*) FILTER (r.flow <> s.flow) AS other_flow,
    coalesce(sum(r.flow), 0)::DOUBLE AS reported_gallons,
    coalesce(sum(s.flow), 0)::DOUBLE AS stored_gallons
FROM $latest_readings AS r
FULL JOIN $location_flows AS s USING (account_id, location_name, flow_time)
GROUP BY ALL

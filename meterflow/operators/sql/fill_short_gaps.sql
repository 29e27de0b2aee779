WITH slots AS $quarter_hour_steps
SELECT meter_id, slot AS flow_time, flow::DOUBLE AS flow, false AS estimated FROM slots
UNION ALL
SELECT
    meter_id,
    slot + step * INTERVAL 15 MINUTES,
    (next_flow::DOUBLE * step + flow::DOUBLE * (steps - step)) / steps,
    true
FROM (SELECT *, unnest(range(1, steps)) AS step FROM slots WHERE steps BETWEEN 2 AND 9)

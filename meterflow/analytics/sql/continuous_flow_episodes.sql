WITH marked AS (
    SELECT *, flow <= 0 OR flow_time > lag(flow_time) OVER series + INTERVAL 1 HOUR AS breaks
    FROM $meter_flows
    WINDOW series AS (PARTITION BY meter_id ORDER BY flow_time)
),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY meter_id ORDER BY flow_time) AS run_no
    FROM marked
)
SELECT meter_id, min(flow_time) AS run_start, max(flow_time) AS run_end, count(*) AS readings,
    sum(flow)::DOUBLE AS gallons, min(flow) AS least_flow
FROM numbered
WHERE flow > 0
GROUP BY meter_id, run_no
HAVING run_end >= run_start + INTERVAL 24 HOURS

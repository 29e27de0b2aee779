WITH marked AS (
    SELECT *, flow_time > max(flow_time) FILTER (flow <> 0) OVER (PARTITION BY meter_id) AS in_tail
    FROM $meter_flows
)
SELECT
    meter_id,
    min(flow_time) FILTER (in_tail) AS stopped_since,
    max(flow_time) AS last_seen,
    count(*) FILTER (in_tail) AS zero_readings,
    zero_readings * (sum(flow) / count(*) FILTER (NOT in_tail)) AS missed_gallons
FROM marked
GROUP BY meter_id
HAVING last_seen >= stopped_since + INTERVAL 24 HOURS

-- Each filled quarter hour of a meter with the next, and the number of steps between them.
SELECT
    *,
    lead(slot) OVER series AS next_slot,
    lead(flow) OVER series AS next_flow,
    date_diff('minute', slot, next_slot) // 15 AS steps
FROM (
    SELECT meter_id, time_bucket(INTERVAL 15 MINUTES, flow_time) AS slot, max(flow) AS flow
    FROM $meter_flows
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY meter_id ORDER BY slot)

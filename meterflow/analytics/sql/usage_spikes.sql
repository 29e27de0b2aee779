WITH centred AS (
    SELECT *, quantile_disc(flow, 0.5) OVER same_hour AS usual
    FROM $meter_flows
    WINDOW same_hour AS (PARTITION BY meter_id, hour(flow_time))
    QUALIFY count(*) OVER same_hour >= 8
),
judged AS (
    SELECT *, quantile_disc(abs(flow - usual), 0.5) OVER same_hour AS deviation
    FROM centred
    WINDOW same_hour AS (PARTITION BY meter_id, hour(flow_time))
)
SELECT meter_id, flow_time, flow, usual::DOUBLE AS usual_flow, deviation::DOUBLE AS spread,
    (flow - usual) / deviation AS score
FROM judged
WHERE deviation > 0 AND flow > usual + 10 * deviation

WITH readings AS (SELECT *, flow_time::DATE AS flow_date FROM $meter_flows)
SELECT
    days.meter_id,
    days.flow_date,
    sum(if(back.flow_date = days.flow_date, -flow, 0))::DOUBLE AS day_gallons,
    sum(-flow)::DOUBLE AS gallons_30_days,
    count(*) AS events_30_days
FROM (SELECT DISTINCT meter_id, flow_date FROM readings) AS days
JOIN readings AS back ON back.meter_id = days.meter_id AND flow < 0
    AND back.flow_date BETWEEN days.flow_date - 29 AND days.flow_date
GROUP BY ALL

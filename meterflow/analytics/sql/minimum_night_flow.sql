WITH nights AS (
    SELECT meter_id, flow_time::DATE AS flow_date, count(*) AS readings,
        4 * min(greatest(flow, 0)) AS rate
    FROM $meter_flows
    WHERE flow_time::TIME >= TIME '02:00' AND flow_time::TIME < TIME '04:00'
    GROUP BY ALL
)
SELECT
    * EXCLUDE (rate),
    rate::DOUBLE AS night_rate,
    sum(rate) OVER week_before / count(*) OVER week_before AS prior_rate,
    (rate > 0 AND prior_rate = 0) IS TRUE AS new_leak
FROM nights
WINDOW week_before AS (
    PARTITION BY meter_id ORDER BY flow_date
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)

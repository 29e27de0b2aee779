WITH fitted AS (
    SELECT meter_id, flow_time, meter_sn, endpoint_sn
    FROM stored_readings
    WHERE meter_id IS NOT NULL AND flow_time IS NOT NULL
        AND meter_sn IS NOT NULL AND endpoint_sn IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY meter_id, flow_time ORDER BY meter_sn DESC, endpoint_sn DESC) = 1
),
marked AS (
    SELECT
        *,
        meter_sn IS DISTINCT FROM lag(meter_sn) OVER series
            OR endpoint_sn IS DISTINCT FROM lag(endpoint_sn) OVER series AS changed
    FROM fitted
    WINDOW series AS (PARTITION BY meter_id ORDER BY flow_time)
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY meter_id ORDER BY flow_time) AS period
    FROM marked
)
SELECT meter_id, period::INT AS period_no, meter_sn, endpoint_sn, min(flow_time) AS valid_from,
    lead(min(flow_time)) OVER (PARTITION BY meter_id ORDER BY period) AS valid_to,
    count(*) AS readings
FROM numbered
GROUP BY meter_id, period, meter_sn, endpoint_sn

-- The true counts that `approx_distinct_readings` estimates.
SELECT grain, period_start, count(*) AS delivered_rows, count(DISTINCT endpoint_sn) AS endpoints,
    count(DISTINCT (account_id, location_name, flow_time)) AS readings
FROM (
    SELECT
        *,
        unnest(['day', 'month', 'all']) AS grain,
        unnest([flow_time::DATE, date_trunc('month', flow_time)::DATE, NULL]) AS period_start
    FROM $typed_readings
)
GROUP BY ALL

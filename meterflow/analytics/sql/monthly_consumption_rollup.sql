WITH months AS (
    SELECT
        CASE grouping(account_id, location_name)
            WHEN 0 THEN 'location' WHEN 1 THEN 'account' ELSE 'all'
        END AS grain,
        date_trunc('month', flow_time)::DATE AS month_start,
        account_id,
        location_name,
        count(*) AS readings,
        sum(flow) AS gallons,
        count(DISTINCT flow_time::DATE) AS active_days
    FROM $location_flows
    GROUP BY month_start, ROLLUP (account_id, location_name)
)
SELECT this.* REPLACE (this.gallons::DOUBLE AS gallons),
    (this.gallons - earlier.gallons)::DOUBLE AS change_gallons
FROM months AS this LEFT JOIN months AS earlier
    ON earlier.month_start + INTERVAL 1 MONTH = this.month_start
    AND earlier.account_id IS NOT DISTINCT FROM this.account_id
    AND earlier.location_name IS NOT DISTINCT FROM this.location_name

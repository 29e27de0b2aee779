WITH months AS (
    SELECT location_district, date_trunc('month', flow_time)::DATE AS month_start, meter_id,
        sum(flow) AS total
    FROM $meter_flows LEFT JOIN meters USING (meter_id)
    GROUP BY ALL
)
SELECT
    location_district,
    month_start,
    (row_number() OVER (district ORDER BY total DESC, meter_id))::INT AS place,
    meter_id,
    total::DOUBLE AS gallons,
    CASE WHEN sum(total) OVER district > 0 THEN total / sum(total) OVER district END
        AS district_share
FROM months
WINDOW district AS (PARTITION BY location_district, month_start)
QUALIFY place <= 5

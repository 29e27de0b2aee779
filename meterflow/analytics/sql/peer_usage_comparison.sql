WITH usage AS (
    SELECT meter_id, location_building_type,
        96 * (sum(flow) / count(*)) / any_value(location_population) AS gallons_per_person_day
    FROM $meter_flows JOIN meters USING (meter_id)
    WHERE location_building_type IS NOT NULL AND location_population > 0
    GROUP BY ALL
    HAVING count(*) >= 96
)
SELECT
    *,
    count(*) OVER same_type AS peers,
    median(gallons_per_person_day) OVER same_type AS peer_median,
    CASE WHEN peer_median > 0 THEN gallons_per_person_day / peer_median END AS peer_ratio
FROM usage
WINDOW same_type AS (PARTITION BY location_building_type)

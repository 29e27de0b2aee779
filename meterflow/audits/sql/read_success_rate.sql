WITH filled AS (
    SELECT DISTINCT account_id, location_name, time_bucket(INTERVAL 15 MINUTES, flow_time) AS slot
    FROM $location_flows
),
expected AS (
    SELECT account_id, location_name,
        unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTES)) AS slot
    FROM filled
    GROUP BY account_id, location_name
)
SELECT account_id, date_trunc('week', slot)::DATE AS week_start, count(*) AS expected_readings,
    count(filled.slot) AS filled_readings, count(filled.slot) / count(*) AS success_rate
FROM expected LEFT JOIN filled USING (account_id, location_name, slot)
GROUP BY ALL

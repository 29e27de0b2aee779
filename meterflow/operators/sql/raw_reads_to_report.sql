SELECT
    account_id,
    location_name,
    time_bucket(INTERVAL 15 MINUTES, read_time) AS flow_time,
    sum(gallons)::DOUBLE AS gallons,
    count(*) AS read_count,
    count(DISTINCT meter_id) AS meter_count
FROM $gallon_reads JOIN meters USING (meter_id)
WHERE flow IS NOT NULL AND read_time IS NOT NULL
    AND regexp_matches(account_id, '[^\p{Z}\t-\r\x1c-\x1f\x85]')
    AND regexp_matches(location_name, '[^\p{Z}\t-\r\x1c-\x1f\x85]')
GROUP BY ALL

SELECT
    location_district,
    time_bucket(INTERVAL 15 MINUTES, read_time) AS flow_time,
    sum(gallons)::DOUBLE AS gallons,
    count(*) AS read_count,
    count(*) FILTER (received_at > read_time + INTERVAL 1 HOUR) AS late_reads
FROM $gallon_reads LEFT JOIN meters USING (meter_id)
WHERE flow IS NOT NULL AND read_time IS NOT NULL
GROUP BY ALL

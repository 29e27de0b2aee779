WITH reads AS (
    SELECT *, lag(read_time) OVER (PARTITION BY meter_id ORDER BY read_time) AS time_before
    FROM $gallon_reads
    WHERE meter_id IS NOT NULL AND read_time IS NOT NULL AND flow > 0
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (read_time > time_before + INTERVAL 10 MINUTES)
            OVER (PARTITION BY meter_id ORDER BY read_time) AS session_no
    FROM reads
)
SELECT meter_id, min(read_time) AS session_start, max(read_time) AS session_end,
    count(*) AS read_count, sum(gallons)::DOUBLE AS gallons
FROM numbered
GROUP BY meter_id, session_no

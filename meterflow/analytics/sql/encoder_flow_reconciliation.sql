WITH reads AS (
    SELECT meter_id, meter_sn, register_number, flow_time, flow,
        try_cast(encoder_read AS BIGINT) AS dial_count,
        try_cast(register_resolution AS DECIMAL(26, 12)) AS resolution
    FROM stored_readings
    WHERE meter_id IS NOT NULL AND meter_sn IS NOT NULL AND flow_time IS NOT NULL
        AND flow IS NOT NULL AND resolution IS NOT NULL
        AND regexp_full_match(encoder_read, '\d{1,12}')
        AND regexp_full_match(register_resolution, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, meter_sn, register_number, flow_time
        ORDER BY flow DESC, dial_count DESC, resolution DESC
    ) = 1
),
pairs AS (
    SELECT *, dial_count - lag(dial_count) OVER series AS advance
    FROM reads
    WINDOW series AS (PARTITION BY meter_id, meter_sn, register_number ORDER BY flow_time)
    QUALIFY flow_time = lag(flow_time) OVER series + INTERVAL 15 MINUTES
),
measured AS (
    SELECT
        pairs.*,
        CASE WHEN dials BETWEEN 1 AND 12 THEN (10 ** dials)::BIGINT END AS turn,
        resolution * CASE
            WHEN advance < -turn / 2 THEN advance + turn
            WHEN advance > turn / 2 THEN advance - turn
            ELSE advance
        END AS gallons
    FROM pairs LEFT JOIN meters USING (meter_id)
)
SELECT meter_id, flow_time::DATE AS flow_date, count(*) AS pairs,
    sum(gallons)::DOUBLE AS encoder_gallons, sum(flow)::DOUBLE AS flow_gallons,
    count(*) FILTER (abs(gallons - flow) > resolution) AS mismatches
FROM measured
GROUP BY ALL

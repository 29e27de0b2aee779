WITH pauses AS (
    SELECT meter_id, received_at AS silent_from,
        lead(received_at) OVER (PARTITION BY meter_id ORDER BY received_at) AS resumed_at
    FROM (SELECT DISTINCT meter_id, received_at FROM endpoint_reads WHERE meter_id IS NOT NULL)
),
measured AS (
    SELECT *, date_diff(
        'microsecond',
        silent_from,
        coalesce(resumed_at, (SELECT max(received_at) FROM endpoint_reads))
    ) / 1e6 / 60 AS silent_minutes
    FROM pauses
)
SELECT * FROM measured WHERE silent_minutes > 60

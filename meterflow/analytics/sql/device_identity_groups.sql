WITH RECURSIVE fittings AS (
    SELECT DISTINCT meter_id, meter_sn, endpoint_sn FROM stored_readings WHERE meter_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.meter_id, b.meter_id AS other
    FROM fittings AS a JOIN fittings AS b
        ON (a.meter_sn = b.meter_sn AND regexp_matches(a.meter_sn, '[^\p{Z}\t-\r\x1c-\x1f\x85]'))
        OR (
            a.endpoint_sn = b.endpoint_sn
            AND regexp_matches(a.endpoint_sn, '[^\p{Z}\t-\r\x1c-\x1f\x85]')
        )
),
reached AS (
    SELECT meter_id, meter_id AS other FROM fittings
    UNION
    SELECT reached.meter_id, links.other FROM reached JOIN links ON links.meter_id = reached.other
)
SELECT meter_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY meter_id

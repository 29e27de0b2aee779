WITH RECURSIVE points AS (
    SELECT meter_id, radians(service_point_latitude) AS north,
        radians(service_point_longitude) AS east
    FROM meters
    WHERE abs(service_point_latitude) <= 90 AND abs(service_point_longitude) <= 180
        AND meter_id IN (SELECT meter_id FROM stored_readings WHERE current_leak_rate > 0)
),
links AS (
    SELECT a.meter_id, b.meter_id AS other
    FROM points AS a JOIN points AS b ON 2 * 6371000 * asin(least(1, sqrt(
        sin((a.north - b.north) / 2) ** 2
        + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2
    ))) <= 500
),
reached AS (
    SELECT meter_id, meter_id AS other FROM points
    UNION
    SELECT reached.meter_id, links.other FROM reached JOIN links ON links.meter_id = reached.other
)
SELECT meter_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY meter_id

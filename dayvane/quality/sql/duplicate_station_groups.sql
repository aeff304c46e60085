-- Stations connected by five or more days of equal values, found by comparing all pairs.
WITH RECURSIVE links AS (
    SELECT a.station_id, b.station_id AS other
    FROM weather a JOIN weather b USING (
        date, n_records, air_temperature_avg, air_temperature_min, air_temperature_max,
        wind_speed_avg
    )
    WHERE a.station_id != b.station_id
    GROUP BY ALL
    HAVING count(*) >= 5
), reachable AS (
    SELECT station_id, other FROM links
    UNION
    SELECT r.station_id, l.other FROM reachable r JOIN links l ON l.station_id = r.other
)
SELECT station_id, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links l WHERE l.station_id = r.station_id) AS n_links
FROM reachable r
GROUP BY station_id

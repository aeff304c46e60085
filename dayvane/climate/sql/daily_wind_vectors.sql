-- Each station-day's mean wind vector.
WITH days AS (
    SELECT station_id, date, count(*) AS n_reports, avg(wind_speed) AS mean_speed,
        avg(if(wind_speed = 0, 0, wind_speed * sin(radians(wind_direction)))) AS from_east,
        avg(if(wind_speed = 0, 0, wind_speed * cos(radians(wind_direction)))) AS from_north,
        sqrt(from_east ** 2 + from_north ** 2) AS vector_speed,
        floor(round(degrees(atan2(from_east, from_north)), 6) + 0.5)::INTEGER AS bearing
    FROM (${dated_reports})
    WHERE wind_speed = 0 OR (wind_speed BETWEEN 1 AND 900 AND wind_direction BETWEEN 1 AND 360)
    GROUP BY station_id, date
)
SELECT station_id, date, n_reports,
    if(vector_speed > 1e-6, if(bearing > 0, bearing, bearing + 360), NULL) AS direction,
    vector_speed, mean_speed, vector_speed / nullif(mean_speed, 0) AS steadiness
FROM days

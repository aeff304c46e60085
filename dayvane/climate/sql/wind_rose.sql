-- Each station's wind by compass sector.
SELECT station_id,
    if(wind_speed = 0, 'calm',
        ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][round(wind_direction / 45)::INTEGER + 1]
    ) AS sector,
    count(*) AS n_reports, count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share,
    avg(wind_speed) AS mean_speed, max(wind_speed) AS max_speed
FROM observations
WHERE wind_speed = 0 OR (wind_speed > 0 AND wind_direction BETWEEN 1 AND 360)
GROUP BY 1, 2

-- The daily rows of the distinct, timed reports, from their plausible values only.
WITH screened AS (
    SELECT station_id, date, hour,
        if(air_temperature BETWEEN -900 AND 600, air_temperature, NULL) AS air_temperature,
        if(dew_point BETWEEN -1000 AND 400, dew_point, NULL) AS dew_point,
        if(sea_lvl_pressure BETWEEN 8600 AND 10900, sea_lvl_pressure, NULL) AS sea_lvl_pressure,
        if(wind_direction BETWEEN 0 AND 360, wind_direction, NULL) AS wind_direction,
        if(wind_speed BETWEEN 0 AND 900, wind_speed, NULL) AS wind_speed,
        if(sky_condition BETWEEN 0 AND 19, sky_condition, NULL) AS sky_condition,
        if(one_hour_precipitation BETWEEN -1 AND 4000, one_hour_precipitation, NULL)
            AS one_hour_precipitation,
        if(six_hour_precipitation BETWEEN -1 AND 9000, six_hour_precipitation, NULL)
            AS six_hour_precipitation
    FROM (SELECT DISTINCT * FROM (${timed_reports}))
)
SELECT station_id, date, ${daily_values}
FROM screened
GROUP BY station_id, date
HAVING count(hour) >= 4

-- Per station and field, the good lines of the newest copies that lack a value.
SELECT station_id, field, count(*) AS n_lines, count(*) - count(number) AS n_missing,
    n_missing / n_lines AS missing_share
FROM (SELECT * FROM (${newest_lines}) WHERE fault IS NULL)
UNPIVOT INCLUDE NULLS (number FOR field IN (
    hour, air_temperature, dew_point, sea_lvl_pressure, wind_direction, wind_speed,
    sky_condition, one_hour_precipitation, six_hour_precipitation
))
GROUP BY station_id, field

-- The station-hours that are reported in more than one version.
SELECT station_id, date, hour, count(*) AS n_rows,
    count(DISTINCT [
        air_temperature, dew_point, sea_lvl_pressure, wind_direction, wind_speed,
        sky_condition, one_hour_precipitation, six_hour_precipitation
    ]) AS n_versions,
    (count(DISTINCT air_temperature) > 1)::INTEGER
        + (count(DISTINCT dew_point) > 1)::INTEGER
        + (count(DISTINCT sea_lvl_pressure) > 1)::INTEGER
        + (count(DISTINCT wind_direction) > 1)::INTEGER
        + (count(DISTINCT wind_speed) > 1)::INTEGER
        + (count(DISTINCT sky_condition) > 1)::INTEGER
        + (count(DISTINCT one_hour_precipitation) > 1)::INTEGER
        + (count(DISTINCT six_hour_precipitation) > 1)::INTEGER AS n_disputed,
    max(air_temperature)::BIGINT - min(air_temperature) AS temperature_spread
FROM (${timed_reports})
GROUP BY station_id, date, hour
HAVING n_versions > 1

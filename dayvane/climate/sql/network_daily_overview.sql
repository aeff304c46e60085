-- The whole network, day by day.
SELECT date, count(*) AS n_stations, sum(n_records)::BIGINT AS total_records,
    avg(air_temperature_avg) AS mean_temperature, avg(wind_speed_avg) AS mean_wind_speed,
    min(air_temperature_min) AS lowest_temperature, max(air_temperature_max) AS highest_temperature,
    count(*) FILTER (one_hour_precipitation_max > 0 OR six_hour_precipitation_max > 0)
        AS n_wet_stations
FROM weather
GROUP BY date

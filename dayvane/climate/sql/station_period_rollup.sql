-- Each station's months, years and whole record.
SELECT station_id, coalesce(month, year, 'all') AS period, count(*) AS n_days,
    sum(n_records)::BIGINT AS total_records, avg(air_temperature_avg) AS mean_temperature,
    avg(sea_lvl_pressure_avg) AS mean_pressure, avg(wind_speed_avg) AS mean_wind_speed,
    min(air_temperature_min) AS lowest_temperature, max(air_temperature_max) AS highest_temperature
FROM (SELECT *, strftime(date, '%Y') AS year, strftime(date, '%Y-%m') AS month FROM weather)
GROUP BY station_id, ROLLUP (year, month)

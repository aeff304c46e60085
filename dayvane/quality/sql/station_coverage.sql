-- How complete each station's years are.
SELECT station_id, year, count(*) AS n_days, min(date) AS first_date, max(date) AS last_date,
    count(*) / (make_date(year + 1, 1, 1) - make_date(year, 1, 1)) AS coverage,
    count(*) FILTER (n_records >= 24) AS n_full_days,
    count(air_temperature_avg) AS n_temperature_days,
    count(sea_lvl_pressure_avg) AS n_pressure_days,
    count(coalesce(one_hour_precipitation_avg, six_hour_precipitation_avg)) AS n_precipitation_days
FROM (SELECT *, year(date)::INTEGER AS year FROM weather)
GROUP BY station_id, year

-- What the acceptable daily rows amount to per year.
SELECT year(date)::INTEGER AS year, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
    min(date) AS first_date, max(date) AS last_date, sum(n_records)::BIGINT AS total_records,
    max(air_temperature_max) AS highest_temperature
FROM weather
WHERE length(station_id) BETWEEN 12 AND 14
GROUP BY 1

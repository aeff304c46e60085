-- Each station's plausible temperatures by hour of day.
WITH reports AS (
    SELECT *, avg(air_temperature) OVER (PARTITION BY station_id, date) AS day_mean
    FROM (${timed_reports})
    WHERE air_temperature BETWEEN -900 AND 600
)
SELECT station_id, hour, count(*) AS n_values, avg(air_temperature) AS mean_temperature,
    median(air_temperature) AS median_temperature, avg(air_temperature - day_mean) AS mean_departure
FROM reports
GROUP BY station_id, hour

-- Each day's temperature against its station's normal for the calendar month.
SELECT station_id, date, air_temperature_avg, avg(air_temperature_avg) OVER baseline AS normal,
    air_temperature_avg - normal AS anomaly,
    anomaly / nullif(stddev_samp(air_temperature_avg) OVER baseline, 0) AS z_score
FROM weather
WHERE air_temperature_avg IS NOT NULL
WINDOW baseline AS (PARTITION BY station_id, month(date))
QUALIFY count(*) OVER baseline >= 20

-- Trailing means of each station's temperature, and its change from the day before.
SELECT d.station_id, d.date,
    avg(past.air_temperature_avg) FILTER (past.date > d.date - 7) AS mean_7d,
    avg(past.air_temperature_avg) AS mean_30d,
    count(past.air_temperature_avg) AS n_values_30d,
    (max(d.air_temperature_avg - past.air_temperature_avg) FILTER (past.date = d.date - 1))::DOUBLE
        AS day_change
FROM weather d JOIN weather past
    ON past.station_id = d.station_id AND past.date BETWEEN d.date - 29 AND d.date
GROUP BY d.station_id, d.date

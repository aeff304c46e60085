-- Runs of three or more consecutive frost days.
WITH frost AS (
    SELECT *, date - (row_number() OVER (PARTITION BY station_id ORDER BY date))::INTEGER AS spell
    FROM weather
    WHERE air_temperature_min < 0
)
SELECT station_id, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS n_days,
    min(air_temperature_min) AS lowest_temperature,
    first(date ORDER BY air_temperature_min, date) AS coldest_date
FROM frost
GROUP BY station_id, spell
HAVING count(*) >= 3

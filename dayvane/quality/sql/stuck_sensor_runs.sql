-- Runs of eight or more equal temperatures, each within six hours of the last.
WITH marked AS (
    SELECT *, air_temperature = lag(air_temperature) OVER series
        AND hour_no - lag(hour_no) OVER series <= 6 AS continues
    FROM (${hourly_highs})
    WINDOW series AS (PARTITION BY station_id ORDER BY hour_no)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY station_id ORDER BY hour_no) AS run_no
    FROM marked
)
SELECT station_id, to_timestamp(min(hour_no) * 3600) AS start_time,
    to_timestamp(max(hour_no) * 3600) AS end_time, air_temperature, count(*) AS n_hours
FROM numbered
GROUP BY station_id, run_no, air_temperature
HAVING count(*) >= 8

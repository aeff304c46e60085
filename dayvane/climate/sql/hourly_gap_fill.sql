-- Hourly mean temperatures, and straight lines across gaps of up to six hours.
WITH known AS (
    SELECT station_id, hour_no, avg(air_temperature) AS value
    FROM (${timed_reports})
    WHERE air_temperature IS NOT NULL
    GROUP BY ALL
), bridges AS (
    SELECT *, lead(hour_no) OVER series - hour_no AS width, lead(value) OVER series AS next_value
    FROM known
    WINDOW series AS (PARTITION BY station_id ORDER BY hour_no)
    QUALIFY width BETWEEN 2 AND 6
)
SELECT station_id, to_timestamp(hour_no * 3600) AS observed_at, value AS air_temperature,
    false AS filled
FROM known
UNION ALL
SELECT station_id, to_timestamp((hour_no + step) * 3600),
    value + (next_value - value) * step / width, true
FROM bridges JOIN range(1, 6) steps(step) ON step < width

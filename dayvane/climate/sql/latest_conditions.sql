-- Each station's most recent day, and its most recent temperature.
WITH latest AS (
    SELECT DISTINCT ON (station_id) * FROM weather ORDER BY date DESC
), known AS (
    SELECT DISTINCT ON (station_id) * FROM weather
    WHERE air_temperature_avg IS NOT NULL
    ORDER BY date DESC
)
SELECT station_id, l.date AS last_date, (DATE '2024-01-15' - l.date)::INTEGER AS days_silent,
    l.n_records, l.air_temperature_avg, l.sea_lvl_pressure_avg, l.wind_speed_avg, l.sky_condition,
    k.air_temperature_avg AS last_known_temperature, k.date AS last_known_date
FROM latest l LEFT JOIN known k USING (station_id)

-- Per station and measure, the values outside the physically possible range.
SELECT station_id, measure, count(*) AS n_values,
    count(*) FILTER (value < low) AS n_low, count(*) FILTER (value > high) AS n_high
FROM (${measure_values}) JOIN (VALUES
    ('air_temperature', -900, 600),
    ('dew_point', -1000, 400),
    ('sea_lvl_pressure', 8600, 10900),
    ('wind_direction', 0, 360),
    ('wind_speed', 0, 900),
    ('sky_condition', 0, 19),
    ('one_hour_precipitation', -1, 4000),
    ('six_hour_precipitation', -1, 9000)
) ranges(measure, low, high) USING (measure)
GROUP BY station_id, measure
HAVING n_low + n_high > 0

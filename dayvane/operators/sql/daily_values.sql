-- The 21 values of a daily row, as a select list. Means are rounded in whole numbers.
count(hour)::INTEGER AS n_records,
(((200000 * sum(air_temperature)
    + sign(sum(air_temperature)) * count(air_temperature))
    // (2 * count(air_temperature)))::BIGINT * 0.00001)::DECIMAL(15,5)
    AS air_temperature_avg,
min(air_temperature)::DECIMAL(15,5) AS air_temperature_min,
max(air_temperature)::DECIMAL(15,5) AS air_temperature_max,
(((200000 * sum(dew_point)
    + sign(sum(dew_point)) * count(dew_point))
    // (2 * count(dew_point)))::BIGINT * 0.00001)::DECIMAL(15,5)
    AS dew_point_avg,
min(dew_point)::DECIMAL(15,5) AS dew_point_min,
max(dew_point)::DECIMAL(15,5) AS dew_point_max,
(((200000 * sum(sea_lvl_pressure)
    + sign(sum(sea_lvl_pressure)) * count(sea_lvl_pressure))
    // (2 * count(sea_lvl_pressure)))::BIGINT * 0.00001)::DECIMAL(15,5)
    AS sea_lvl_pressure_avg,
min(sea_lvl_pressure)::DECIMAL(15,5) AS sea_lvl_pressure_min,
max(sea_lvl_pressure)::DECIMAL(15,5) AS sea_lvl_pressure_max,
(((200000 * sum(wind_direction)
    + sign(sum(wind_direction)) * count(wind_direction))
    // (2 * count(wind_direction)))::BIGINT * 0.00001)::DECIMAL(15,5)
    AS wind_direction,
(((200000 * sum(wind_speed)
    + sign(sum(wind_speed)) * count(wind_speed))
    // (2 * count(wind_speed)))::BIGINT * 0.00001)::DECIMAL(15,5)
    AS wind_speed_avg,
min(wind_speed)::DECIMAL(15,5) AS wind_speed_min,
max(wind_speed)::DECIMAL(15,5) AS wind_speed_max,
((2 * sum(sky_condition) + sign(sum(sky_condition)) * count(sky_condition))
    // (2 * count(sky_condition)))::INTEGER AS sky_condition,
(((200000 * sum(one_hour_precipitation)
    + sign(sum(one_hour_precipitation)) * count(one_hour_precipitation))
    // (2 * count(one_hour_precipitation)))::BIGINT * 0.00001)::DECIMAL(15,5)
    AS one_hour_precipitation_avg,
min(one_hour_precipitation)::DECIMAL(15,5) AS one_hour_precipitation_min,
max(one_hour_precipitation)::DECIMAL(15,5) AS one_hour_precipitation_max,
(((200000 * sum(six_hour_precipitation)
    + sign(sum(six_hour_precipitation)) * count(six_hour_precipitation))
    // (2 * count(six_hour_precipitation)))::BIGINT * 0.00001)::DECIMAL(15,5)
    AS six_hour_precipitation_avg,
min(six_hour_precipitation)::DECIMAL(15,5) AS six_hour_precipitation_min,
max(six_hour_precipitation)::DECIMAL(15,5) AS six_hour_precipitation_max

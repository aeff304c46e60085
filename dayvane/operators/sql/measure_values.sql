-- The staged reports with one row for each measure that has a value.
UNPIVOT observations
ON air_temperature, dew_point, sea_lvl_pressure, wind_direction, wind_speed,
    sky_condition, one_hour_precipitation, six_hour_precipitation
INTO NAME measure VALUE value

-- The 13 staging columns of a line that was split into fields and numbers n, as a select list.
fields[1] AS station_id, n[2] AS year, n[3] AS month, n[4] AS day, n[5] AS hour,
n[6] AS air_temperature, n[7] AS dew_point, n[8] AS sea_lvl_pressure,
n[9] AS wind_direction, n[10] AS wind_speed, n[11] AS sky_condition,
n[12] AS one_hour_precipitation, n[13] AS six_hour_precipitation

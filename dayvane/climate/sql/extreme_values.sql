-- The daily values that can set a record, scored so that the most extreme is the greatest.
SELECT station_id, date, kind, value, if(kind = 'coldest', -value, value) AS score
FROM weather
UNPIVOT (value FOR kind IN (
    air_temperature_max AS hottest, air_temperature_min AS coldest,
    wind_speed_max AS windiest, six_hour_precipitation_max AS wettest
))

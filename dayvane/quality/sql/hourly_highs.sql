-- The highest temperature of each station-hour that has one.
SELECT station_id, date, hour, hour_no, max(air_temperature) AS air_temperature
FROM (${timed_reports})
WHERE air_temperature IS NOT NULL
GROUP BY ALL

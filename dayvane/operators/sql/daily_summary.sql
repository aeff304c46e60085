-- One row per station and day with at least four reports.
SELECT station_id, date, ${daily_values}
FROM (${dated_reports})
GROUP BY station_id, date
HAVING count(hour) >= 4

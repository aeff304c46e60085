-- The reports of each staged station-day: those with an hour, and all.
SELECT station_id, date, count(hour)::INTEGER AS n_records, count(*) AS n_rows
FROM (${dated_reports})
GROUP BY station_id, date

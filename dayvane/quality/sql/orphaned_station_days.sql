-- Stored days with fewer than four reports in the newest copy of their file.
WITH newest AS (${newest_lines}), stored AS (
    SELECT *, printf('%s-%04d.gz', station_id, year(date)) AS file_name FROM weather
)
SELECT s.station_id, s.date, s.n_records AS stored_records,
    count(l.hour)::INTEGER AS source_records, c.snapshot_date
FROM stored s
JOIN (SELECT DISTINCT file_name, snapshot_date FROM newest) c USING (file_name)
LEFT JOIN newest l ON l.file_name = s.file_name AND l.date = s.date AND l.fault IS NULL
GROUP BY ALL
HAVING count(l.hour) < 4

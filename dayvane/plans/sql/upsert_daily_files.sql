-- The daily table after an upsert of the days in the run date's text files.
WITH fresh AS (
    SELECT station_id, date, ${daily_values}
    FROM (SELECT *, ${real_date} AS date FROM (${ingest_daily_files}))
    WHERE date IS NOT NULL AND length(station_id) BETWEEN 12 AND 14
    GROUP BY station_id, date
    HAVING count(hour) >= 4
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM weather ANTI JOIN fresh USING (station_id, date)

-- The daily table after an insert of the staged years that repeat no stored key.
WITH fresh AS (SELECT * FROM (${daily_summary}) WHERE length(station_id) = 12)
SELECT * FROM weather
UNION ALL
SELECT * FROM fresh
WHERE year(date) NOT IN (SELECT year(date) FROM fresh JOIN weather USING (station_id, date))

-- The daily table after an upsert of the staged days.
WITH fresh AS (${loadable_days})
SELECT * FROM fresh
UNION ALL
SELECT * FROM weather ANTI JOIN fresh USING (station_id, date)

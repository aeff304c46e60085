-- The daily table without the days that their file no longer supports.
SELECT * FROM weather ANTI JOIN (${orphaned_station_days}) USING (station_id, date)

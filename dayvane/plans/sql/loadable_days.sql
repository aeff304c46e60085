-- The staged days whose station the daily table accepts.
SELECT * FROM (${daily_summary}) WHERE length(station_id) BETWEEN 12 AND 14

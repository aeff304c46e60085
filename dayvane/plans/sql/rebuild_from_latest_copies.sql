-- The daily rows of each file's newest copy.
SELECT station_id, date, ${daily_values}
FROM (${newest_lines})
WHERE fault IS NULL
GROUP BY station_id, date
HAVING count(hour) >= 4

-- The daily table after all snapshots, each day from the newest one that supports it.
WITH fresh AS (
    SELECT station_id, date, ${daily_values}, snapshot_date
    FROM (${checked_lines})
    WHERE fault IS NULL
    GROUP BY station_id, date, snapshot_date
    HAVING count(hour) >= 4
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY station_id, date)
)
SELECT * FROM fresh
UNION ALL
SELECT *, NULL FROM weather ANTI JOIN fresh USING (station_id, date)

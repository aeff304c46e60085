-- The daily table once every copy has been summarised on its own and upserted.
WITH fresh AS (
    SELECT station_id, date, ${daily_values}
    FROM (${checked_lines})
    WHERE fault IS NULL
    GROUP BY station_id, date, snapshot_date, file_name
    HAVING count(hour) >= 4
    QUALIFY row_number() OVER (
        PARTITION BY station_id, date ORDER BY snapshot_date DESC, count(hour) DESC, file_name DESC
    ) = 1
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM weather ANTI JOIN fresh USING (station_id, date)

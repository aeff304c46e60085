-- Per station, the staged reports and days that break each rule of the daily table.
WITH reports AS (
    SELECT *, ${real_date} AS date,
        date IS NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AS impossible
    FROM observations
), candidates AS (
    SELECT station_id, date FROM reports WHERE NOT impossible GROUP BY ALL HAVING count(hour) >= 4
), violations AS (
    SELECT station_id, 'impossible_date' AS rule FROM reports WHERE impossible
    UNION ALL
    SELECT station_id, 'null_date' FROM candidates WHERE date IS NULL
    UNION ALL
    SELECT station_id, 'station_length' FROM candidates
    WHERE length(station_id) NOT BETWEEN 12 AND 14
    UNION ALL
    SELECT station_id, 'duplicate_key' FROM candidates SEMI JOIN weather USING (station_id, date)
)
SELECT station_id, rule, count(*) AS n_violations FROM violations GROUP BY ALL

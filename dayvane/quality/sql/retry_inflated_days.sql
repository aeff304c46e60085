-- The days with surplus copies of a report, with and without them.
WITH reports AS (${dated_reports}), staged AS (
    SELECT station_id, date, count(*) AS n_rows, ${daily_values} FROM reports GROUP BY 1, 2
), clean AS (
    SELECT station_id, date, count(*) AS n_rows, ${daily_values}
    FROM (SELECT DISTINCT * FROM reports)
    GROUP BY 1, 2
)
SELECT station_id, date, s.n_rows - c.n_rows AS n_surplus, s.n_records,
    c.n_records AS clean_records, s.n_records >= 4 AND c.n_records < 4 AS passes_only_by_copies,
    s.air_temperature_avg AS temperature_avg, c.air_temperature_avg AS clean_temperature_avg
FROM staged s JOIN clean c USING (station_id, date)
WHERE s.n_rows > c.n_rows

-- What becomes of each year's staged reports in each mode, if nothing may be set aside.
WITH reports AS (
    SELECT *, coalesce(year::VARCHAR, 'unknown') AS stage, ${real_date} AS date,
        date IS NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AS impossible
    FROM observations
), days AS (
    SELECT stage, station_id, date, count(hour) >= 4 AS counts, bool_or(impossible) AS impossible
    FROM reports
    GROUP BY stage, station_id, date
), outcomes AS (
    SELECT mode, stage, count(*) FILTER (counts) AS n_days,
        count(weather.date) FILTER (counts) AS n_stored,
        CASE
            WHEN bool_or(impossible) THEN 'bad_date'
            WHEN bool_or(counts AND (date IS NULL OR length(station_id) NOT BETWEEN 12 AND longest))
                THEN 'constraint'
            WHEN mode = 'append' AND n_stored > 0 THEN 'conflict'
            ELSE 'loaded'
        END AS status
    FROM days LEFT JOIN weather USING (station_id, date),
        (VALUES ('append', 12), ('upsert', 14)) modes(mode, longest)
    GROUP BY mode, stage
)
SELECT mode, stage, status, if(status = 'loaded', n_days - n_stored, 0) AS n_inserted,
    if(status = 'loaded', n_stored, 0) AS n_replaced
FROM outcomes

-- The days of each closed year's text files, unless an earlier year that was loaded has one too.
WITH RECURSIVE staged AS (
    SELECT ${staging_fields}, file_path[5:8]::INTEGER AS source_year
    FROM (${text_file_lines})
    WHERE file_path[5:8] BETWEEN '1999' AND '2023'
    QUALIFY bool_and(typed AND length(fields[1]) <= 12) OVER (PARTITION BY file_path)
), days AS (
    SELECT station_id, date, ${daily_values}, source_year
    FROM (SELECT *, ${real_date} AS date FROM staged)
    WHERE date IS NOT NULL AND length(station_id) = 12
    GROUP BY station_id, date, source_year
    HAVING count(hour) >= 4
), clashes AS MATERIALIZED (
    SELECT later.source_year, list(DISTINCT earlier.source_year) AS rivals
    FROM days later JOIN days earlier USING (station_id, date)
    WHERE earlier.source_year < later.source_year
    GROUP BY 1
), runs(last_year, loaded) AS (
    SELECT 1998, []::INTEGER[]
    UNION ALL
    SELECT last_year + 1, if(list_has_any(loaded, rivals), loaded, loaded || [last_year + 1])
    FROM runs LEFT JOIN clashes ON source_year = last_year + 1
    WHERE last_year < 2023
)
SELECT * FROM days WHERE source_year IN (SELECT unnest(loaded) FROM runs)

-- What an upsert would do to the stored row of each staged day.
WITH fresh AS (
    SELECT station_id, date, [*COLUMNS(* EXCLUDE (station_id, date))] AS new_values
    FROM (${loadable_days})
), stored AS (
    SELECT station_id, date, [*COLUMNS(* EXCLUDE (station_id, date))] AS old_values FROM weather
), paired AS (
    SELECT *, if(old_values IS NULL, NULL, list_zip(old_values, new_values)) AS pairs
    FROM fresh LEFT JOIN stored USING (station_id, date)
), counted AS (
    SELECT station_id, date,
        len([1 FOR p IN pairs IF p[1] IS DISTINCT FROM p[2]])::INTEGER AS n_changed,
        len([1 FOR p IN pairs IF p[1] IS NOT NULL AND p[2] IS NULL])::INTEGER AS n_erased
    FROM paired
)
SELECT station_id, date,
    CASE WHEN n_changed IS NULL THEN 'insert' WHEN n_changed = 0 THEN 'unchanged' ELSE 'update' END
        AS action,
    n_changed, n_erased
FROM counted

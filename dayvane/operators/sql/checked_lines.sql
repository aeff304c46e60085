-- Every raw line with its typed fields, its date and its fault.
WITH split AS (
    SELECT file_name, snapshot_date, line_no, value, string_split(${normalized_line}, ' ') AS fields
    FROM raw_lines
), numbers AS (
    SELECT *, [TRY_CAST(nullif(field, '-9999') AS INTEGER) FOR field IN fields] AS n FROM split
), typed AS (
    SELECT *, fields[1] AS station_id, n[2] AS year, n[3] AS month, n[4] AS day, n[5] AS hour,
        n[6] AS air_temperature, n[7] AS dew_point, n[8] AS sea_lvl_pressure,
        n[9] AS wind_direction, n[10] AS wind_speed, n[11] AS sky_condition,
        n[12] AS one_hour_precipitation, n[13] AS six_hour_precipitation
    FROM numbers
)
SELECT * EXCLUDE (fields, n), ${real_date} AS date,
    CASE
        WHEN len(fields) != 13 THEN 'fields'
        WHEN NOT list_bool_and([
            regexp_full_match(field, '[+-]?[0-9]+') AND TRY_CAST(field AS INTEGER) IS NOT NULL
            FOR field IN fields[2:]
        ]) THEN 'integer'
        WHEN length(station_id) NOT BETWEEN 12 AND 14 THEN 'station'
        WHEN date IS NULL THEN 'date'
    END AS fault
FROM typed

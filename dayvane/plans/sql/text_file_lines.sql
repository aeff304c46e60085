-- The fields of the lines in the year folders' text files, and whether they can be typed.
WITH split AS (
    SELECT file_path, string_split(value, ' ') AS fields
    FROM combined_lines
    WHERE regexp_full_match(file_path, 'raw/[0-9]{4}/[^/]*\.txt')
)
SELECT *, [TRY_CAST(nullif(field, '-9999') AS INTEGER) FOR field IN fields] AS n,
    len(fields) = 13 AND fields[1] != '-9999' AND list_bool_and([
        regexp_full_match(field, '[+-]?[0-9]+') AND TRY_CAST(field AS INTEGER) IS NOT NULL
        FOR field IN fields[2:]
    ]) AS typed
FROM split

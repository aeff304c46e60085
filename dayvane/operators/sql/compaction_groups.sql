-- Each year's files in natural order, in groups of 500.
WITH keyed AS (
    SELECT year, file_name, [
        (replace(rtrim(run, '0123456789'), '-', '~'), regexp_extract(run, '[0-9]+')::BIGNUM)
        FOR run IN regexp_extract_all(file_name, '[^0-9]*[0-9]+')
    ] AS runs
    FROM (${regular_objects})
)
SELECT year, file_name,
    row_number() OVER (PARTITION BY year ORDER BY runs, file_name) AS file_no,
    ((file_no - 1) // 500)::INTEGER AS group_no
FROM keyed

-- The daily rows of each file's newest copy, with the faulty lines that are good once mended.
WITH newest AS MATERIALIZED (${newest_lines}), mended AS (
    WITH raw_lines AS (
        SELECT file_name, snapshot_date, line_no, regexp_replace(
            translate(value, chr(160) || '−０１２３４５６７８９', ' -0123456789'),
            '[ \t\n\v\f\r]+$', ''
        ) AS value
        FROM newest
        WHERE fault IS NOT NULL
    )
    SELECT * FROM (${checked_lines})
)
SELECT station_id, date, ${daily_values}, count(*) FILTER (recovered) AS n_recovered
FROM (SELECT *, false AS recovered FROM newest UNION ALL SELECT *, true FROM mended)
WHERE fault IS NULL
GROUP BY station_id, date
HAVING count(hour) >= 4

-- Per closed year, the objects that changed after it ended.
SELECT year, count(*) AS n_objects, count(*) FILTER (late) AS n_late,
    coalesce(sum(size_bytes) FILTER (late), 0)::BIGINT AS late_bytes,
    count(*) FILTER (last_modified > TIMESTAMPTZ '2024-01-14 00:01:00+00') AS n_last_day,
    max(last_modified) AS newest_change
FROM (
    SELECT *, year(make_timestamp(epoch_us(last_modified))) > year AS late
    FROM (${regular_objects})
)
WHERE year BETWEEN 1999 AND 2023
GROUP BY year

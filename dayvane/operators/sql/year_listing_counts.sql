-- Objects, bytes, recent changes and look-alike siblings of each year's folder.
WITH matched AS (
    SELECT *, starts_with(object_key, 'hourly/data/' || year || '/') AS inside
    FROM range(1999, 2025) years(year)
    LEFT JOIN object_listing ON starts_with(object_key, 'hourly/data/' || year)
)
SELECT year::INTEGER AS year,
    count(*) FILTER (inside) AS n_objects,
    coalesce(sum(size_bytes) FILTER (inside), 0)::BIGINT AS total_bytes,
    count(*) FILTER (inside AND last_modified > TIMESTAMPTZ '2024-01-14 00:01:00+00') AS n_changed,
    count(*) FILTER (NOT inside) AS n_siblings
FROM matched
GROUP BY 1

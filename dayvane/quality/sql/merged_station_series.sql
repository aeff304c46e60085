-- The daily rows with each group of duplicate ids as one station.
SELECT coalesce(g.group_id, w.station_id) AS station_id, w.* EXCLUDE (station_id),
    w.station_id AS source_id
FROM weather w LEFT JOIN (${duplicate_station_groups}) g ON g.station_id = w.station_id
QUALIFY row_number() OVER (
    PARTITION BY coalesce(g.group_id, w.station_id), w.date
    ORDER BY w.n_records DESC NULLS LAST, w.station_id
) = 1

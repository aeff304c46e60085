-- The older daily table with the rows under each repairable id moved to their true station.
WITH ids AS (${station_keys}), repairs AS (
    SELECT legacy_id, min(station_id) AS true_id
    FROM ids
    WHERE legacy_id NOT IN (SELECT station_id FROM ids)
    GROUP BY legacy_id
    HAVING count(DISTINCT station_id) = 1
), moved AS (
    SELECT stored.* REPLACE (coalesce(true_id, station_id) AS station_id), legacy_id AS moved_from
    FROM legacy_weather stored LEFT JOIN repairs ON station_id = legacy_id
)
SELECT * FROM moved
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY moved_from NULLS FIRST) = 1

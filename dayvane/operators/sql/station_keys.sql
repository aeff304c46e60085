-- Each regular object's station, and the id that cutting out the first year would give.
SELECT object_key, station_id,
    regexp_replace(file_name[:-4], '-' || object_key[13:16], '') AS legacy_id,
    station_id != legacy_id AS corrupted,
    length(station_id) BETWEEN 12 AND 14 AS daily_ok,
    length(station_id) = 12 AS historical_ok
FROM (${regular_objects})

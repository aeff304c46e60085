-- All objects under the data prefix, with what regular keys encode.
SELECT object_key, string_split(object_key, '/')[-1] AS file_name, r.year IS NOT NULL AS regular,
    r.year, r.station_id, l.last_modified, l.size_bytes
FROM object_listing l LEFT JOIN (${regular_objects}) r USING (object_key)
WHERE starts_with(object_key, 'hourly/data/')

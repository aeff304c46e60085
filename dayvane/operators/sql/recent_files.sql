-- The open year's objects that changed since 24 hours before the run.
SELECT object_key, last_modified, size_bytes
FROM object_listing
WHERE starts_with(object_key, 'hourly/data/2024/')
    AND last_modified > TIMESTAMPTZ '2024-01-14 00:01:00+00'

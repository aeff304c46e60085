-- The listed objects with regular keys.
SELECT *, TRY_CAST(object_key[13:16] AS INTEGER) AS year, object_key[18:] AS file_name,
    object_key[18:-9] AS station_id
FROM object_listing
WHERE ${regular_key}

-- The regular keys on which the listing and the downloads disagree.
SELECT object_key,
    CASE
        WHEN a.object_key IS NULL THEN 'missing'
        WHEN l.object_key IS NULL THEN 'withdrawn'
        WHEN l.last_modified > a.last_modified THEN 'stale'
        WHEN size_bytes != octet_length(content) THEN 'size_mismatch'
    END AS status,
    size_bytes AS listed_bytes, octet_length(content) AS fetched_bytes
FROM object_listing l FULL JOIN archives a USING (object_key)
WHERE status IS NOT NULL AND ${regular_key}

-- The checked lines of each file's newest copy.
SELECT * FROM (${checked_lines})
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY file_name)

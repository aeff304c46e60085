-- The faulty raw lines.
SELECT file_name, snapshot_date, line_no, value, fault
FROM (${checked_lines})
WHERE fault IS NOT NULL

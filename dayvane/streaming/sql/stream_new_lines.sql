-- The distinct reports among the good raw lines.
SELECT DISTINCT * EXCLUDE (file_name, snapshot_date, line_no) FROM (${parse_lines})

-- Every raw line in normalised form.
SELECT file_name, snapshot_date, line_no, ${normalized_line} AS line
FROM raw_lines

-- The lines of the run date's text files that have no bad line.
SELECT ${staging_fields}
FROM (${text_file_lines})
WHERE starts_with(file_path, 'raw/2024/') AND contains(file_path, '2024-01-15')
QUALIFY bool_and(typed AND length(fields[1]) <= 14) OVER (PARTITION BY file_path)

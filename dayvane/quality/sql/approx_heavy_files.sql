-- The files with at least one percent of all lines.
SELECT file_name, count(*) AS estimated_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM raw_lines
GROUP BY file_name
QUALIFY 100 * estimated_lines >= total_lines

-- Each text file's lines, bad lines and whether it can be staged.
SELECT file_path, file_path[5:8]::INTEGER AS year, count(*) AS n_lines,
    count(*) FILTER (NOT typed OR length(fields[1]) > 12) AS n_bad_lines,
    n_bad_lines = 0 AS loaded,
    if(loaded, n_lines, 0) AS n_staged
FROM (${text_file_lines})
GROUP BY file_path

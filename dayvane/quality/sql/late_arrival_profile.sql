-- Reports by the days between the fetch at which they were due and the first that had them.
WITH reports AS (
    SELECT file_name, date, hour, min(snapshot_date) AS first_seen
    FROM (${checked_lines})
    WHERE fault IS NULL AND hour BETWEEN 0 AND 23
    GROUP BY ALL
), delays AS (
    SELECT r.file_name, greatest(first_seen - min(c.snapshot_date), 0) AS delay_days
    FROM reports r LEFT JOIN (SELECT DISTINCT file_name, snapshot_date FROM raw_lines) c
        ON c.file_name = r.file_name AND c.snapshot_date > r.date
    GROUP BY r.file_name, date, hour, first_seen
)
SELECT delay_days::INTEGER AS delay_days, count(*) AS n_reports,
    count(DISTINCT file_name) AS n_files, count(*) / (SELECT count(*) FROM reports) AS share
FROM delays
GROUP BY 1

-- The lines that each copy adds to and removes from the copy before it.
WITH copies AS (
    SELECT file_name, snapshot_date, count(*) AS n_lines,
        lag(snapshot_date) OVER (PARTITION BY file_name ORDER BY snapshot_date) AS previous_date
    FROM raw_lines
    GROUP BY file_name, snapshot_date
), balances AS (
    SELECT c.*, l.value, sum(if(l.snapshot_date = c.snapshot_date, 1, -1)) AS balance
    FROM copies c JOIN raw_lines l
        ON l.file_name = c.file_name AND l.snapshot_date IN (c.snapshot_date, c.previous_date)
    GROUP BY ALL
)
SELECT file_name, snapshot_date, previous_date, n_lines,
    sum(greatest(balance, 0))::BIGINT AS n_added, sum(greatest(-balance, 0))::BIGINT AS n_removed
FROM balances
GROUP BY ALL

-- Successive report times of a station that are more than 24 hours apart.
WITH steps AS (
    SELECT *, lag(hour_no) OVER (PARTITION BY station_id ORDER BY hour_no) AS previous
    FROM (SELECT DISTINCT station_id, hour_no FROM (${timed_reports}))
)
SELECT station_id, to_timestamp(previous * 3600) AS last_seen,
    to_timestamp(hour_no * 3600) AS back_at, hour_no - previous AS silent_hours
FROM steps
WHERE hour_no - previous > 24

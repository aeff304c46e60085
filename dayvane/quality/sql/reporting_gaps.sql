-- The days missing between a station's successive stored days.
SELECT station_id, lag(date) OVER (PARTITION BY station_id ORDER BY date) + 1 AS gap_start,
    date - 1 AS gap_end, (date - gap_start)::INTEGER AS n_days
FROM weather
QUALIFY n_days > 0

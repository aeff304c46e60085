-- Each station's all-time records.
SELECT station_id, kind, value AS record_value, min(date) AS first_date, max(date) AS last_date,
    count(*) AS n_days
FROM (${extreme_values})
GROUP BY station_id, kind, value, score
QUALIFY score = max(score) OVER (PARTITION BY station_id, kind)

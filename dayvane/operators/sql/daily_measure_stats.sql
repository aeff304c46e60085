-- Count, sum, mean and extremes per station, day and measure.
SELECT station_id, date, measure, count(*) AS n_values, sum(value)::BIGINT AS total,
    (((200000 * sum(value) + sign(total) * n_values) // (2 * n_values))::BIGINT * 0.00001)
        ::DECIMAL(15,5) AS avg_value,
    min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, ${real_date} AS date FROM (${measure_values}))
WHERE date IS NOT NULL
GROUP BY station_id, date, measure

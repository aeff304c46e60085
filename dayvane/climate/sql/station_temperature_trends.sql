-- Each station's median slope between the same calendar month of any two years.
WITH cells AS (
    SELECT station_id, month(date) AS month, year(date)::INTEGER AS year,
        sum(air_temperature_avg) AS total, count(*) AS n
    FROM weather
    WHERE air_temperature_avg BETWEEN -900 AND 600
    GROUP BY 1, 2, 3
    HAVING n >= 10
), pairs AS (
    SELECT station_id, earlier.year AS from_year, later.year AS to_year,
        (later.total * earlier.n - earlier.total * later.n)::DOUBLE
            / (earlier.n * later.n * (later.year - earlier.year)) AS slope
    FROM cells earlier JOIN cells later USING (station_id, month)
    WHERE earlier.year < later.year
)
SELECT station_id, min(from_year) AS first_year, max(to_year) AS last_year, count(*) AS n_pairs,
    count(*) FILTER (slope > 0) AS n_rising, count(*) FILTER (slope < 0) AS n_falling,
    median(slope) AS trend
FROM pairs
GROUP BY station_id

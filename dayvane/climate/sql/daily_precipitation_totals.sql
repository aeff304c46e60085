-- Daily precipitation from four blocks of six hours.
WITH hours AS (
    SELECT station_id, if(hour = 0, date - 1, date) AS rain_date, if(hour = 0, 24, hour) AS ending,
        max(greatest(one_hour_precipitation, 0)) FILTER (one_hour_precipitation >= -1) AS one_hour,
        max(greatest(six_hour_precipitation, 0)) FILTER (six_hour_precipitation >= -1) AS six_hours
    FROM (${timed_reports})
    GROUP BY ALL
), blocks AS (
    SELECT station_id, rain_date, max(six_hours) FILTER (ending % 6 = 0) AS reported,
        coalesce(reported, sum(one_hour)) AS amount
    FROM hours
    GROUP BY station_id, rain_date, ceil(ending / 6)
)
SELECT station_id, rain_date AS date, sum(amount)::BIGINT AS total,
    count(*)::INTEGER AS n_blocks, count(reported)::INTEGER AS n_six_hour_blocks
FROM blocks
WHERE amount IS NOT NULL
GROUP BY station_id, rain_date

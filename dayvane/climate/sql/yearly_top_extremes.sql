-- Each year's ten hottest, coldest and windiest station-days.
SELECT year(date)::INTEGER AS year, kind,
    (row_number() OVER (PARTITION BY year(date), kind ORDER BY score DESC, date, station_id))
        ::INTEGER AS rank_no,
    station_id, date, value AS ranked_value
FROM (${extreme_values})
WHERE kind != 'wettest'
QUALIFY rank_no <= 10

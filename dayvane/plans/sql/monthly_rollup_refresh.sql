-- The monthly summary, recomputed in full after an upsert of the staged days.
SELECT station_id, date_trunc('month', date)::DATE AS month_start, count(*) AS n_days,
    avg(d.air_temperature_avg) AS mean_temperature,
    min(d.air_temperature_min) AS lowest_temperature,
    max(d.air_temperature_max) AS highest_temperature,
    count(fresh.n_records) > 0 AS refreshed
FROM (${upsert_staged_summary}) d LEFT JOIN (${loadable_days}) fresh USING (station_id, date)
GROUP BY 1, 2

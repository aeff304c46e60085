-- The staged days with four reports that are already stored.
SELECT station_id, date, w.n_records AS stored_records, d.n_records AS new_records
FROM (${staged_day_counts}) d JOIN weather w USING (station_id, date)
WHERE d.n_records >= 4

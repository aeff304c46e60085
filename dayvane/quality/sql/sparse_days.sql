-- The staged days with fewer than four reports.
SELECT d.*, w.date IS NOT NULL AS in_table
FROM (${staged_day_counts}) d LEFT JOIN weather w USING (station_id, date)
WHERE d.n_records < 4
